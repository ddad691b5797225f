-- The least plant name (binary order) of each group in a report.
SELECT r."group", min(r.plant COLLATE "binary") AS plant
FROM (${report}) r WHERE r.plant IS NOT NULL GROUP BY r."group"
