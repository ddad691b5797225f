-- Every reading with its UTC reading day.
SELECT *, CAST(timezone('UTC', pr_datetime) AS DATE) AS day FROM api1_monitor
