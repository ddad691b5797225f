-- Exact distinct plants reporting each UTC day, the figure the approximate count estimates.
SELECT CAST(timezone('UTC', pr_datetime) AS DATE) AS day, count(DISTINCT solarplant_id) AS active_plants
FROM api1_monitor GROUP BY 1
