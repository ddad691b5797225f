-- Plant days of an inclusive range without any reading.
SELECT s.id AS solarplant_id, CAST(d.day AS DATE) AS day
FROM solarplant s
CROSS JOIN (SELECT unnest(generate_series(DATE ${first_day}, DATE ${last_day}, INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (
    SELECT 1 FROM api1_monitor a
    WHERE a.solarplant_id = s.id
      AND CAST(timezone('UTC', a.pr_datetime) AS DATE) = CAST(d.day AS DATE))
