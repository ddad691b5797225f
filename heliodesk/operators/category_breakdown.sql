-- Report rows and validated energy per category name.
SELECT reason_code, count(*) AS report_rows, sum(energy_validated) AS energy_validated
FROM (${report}) r GROUP BY reason_code
