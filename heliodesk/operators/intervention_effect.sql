-- Mean performance ratio in the days before and after each finished intervention.
WITH work AS (
    SELECT DISTINCT solarplant_id, startdatetime, enddatetime, invertername
    FROM monitorcomment WHERE solarplant_id IS NOT NULL AND enddatetime >= startdatetime
), readings AS (
    SELECT solarplant_id AS plant, pr_datetime AS t, CAST(min(pr_acquisition) AS DECIMAL(28, 17)) AS v
    FROM api1_monitor GROUP BY ALL HAVING v IS NOT NULL
)
SELECT w.*,
       CAST(sum(v) FILTER (t < startdatetime) AS DOUBLE) / count(v) FILTER (t < startdatetime) AS pr_before,
       CAST(sum(v) FILTER (t > enddatetime) AS DOUBLE) / count(v) FILTER (t > enddatetime) AS pr_after,
       count(v) FILTER (t < startdatetime) AS readings_before,
       count(v) FILTER (t > enddatetime) AS readings_after
FROM work w LEFT JOIN readings r
  ON plant = solarplant_id
 AND ((t > startdatetime - INTERVAL $hours HOUR AND t < startdatetime)
      OR (t > enddatetime AND t < enddatetime + INTERVAL $hours HOUR))
GROUP BY ALL
