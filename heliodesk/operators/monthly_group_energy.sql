-- Per report month and group of the monthly report: rows, energy and irradiation.
SELECT report_year, report_month, "group", count(*) AS report_rows,
       sum(energy_validated) AS energy_validated, sum(irradiation_validated) AS irradiation_validated
FROM (${monthly_report}) m
GROUP BY report_year, report_month, "group"
