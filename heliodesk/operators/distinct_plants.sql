-- Distinct plant names of one group in a report.
SELECT DISTINCT r.plant FROM (${report}) r WHERE r."group" = ${group} AND r.plant IS NOT NULL
