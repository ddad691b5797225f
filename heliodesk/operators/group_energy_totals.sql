-- Rows, validated energy and irradiation per group of a report.
SELECT r."group", count(*) AS report_rows, sum(energy_validated) AS energy_validated,
       sum(irradiation_validated) AS irradiation_validated
FROM (${report}) r GROUP BY r."group"
