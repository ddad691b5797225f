-- Hours per plant and month with work under way: merged periods first, then their months.
WITH spans AS (
    SELECT DISTINCT solarplant_id, timezone('UTC', startdatetime) AS s, timezone('UTC', enddatetime) AS e
    FROM monitorcomment
    WHERE solarplant_id IS NOT NULL AND enddatetime > startdatetime
      AND startdatetime > $lo AND enddatetime < $hi
), flagged AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY solarplant_id ORDER BY s, e
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   THEN 0 ELSE 1 END AS opens
    FROM spans
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY solarplant_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS p
    FROM flagged
), periods AS (
    SELECT solarplant_id, min(s) AS s, max(e) AS e FROM numbered GROUP BY solarplant_id, p
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', s), e, INTERVAL 1 MONTH)) AS m FROM periods
)
SELECT solarplant_id, CAST(m AS DATE) AS month,
       sum(epoch_us(least(e, m + INTERVAL 1 MONTH)) - epoch_us(greatest(s, m))) / 3.6e9 AS hours,
       count(*) AS periods
FROM months WHERE e > m GROUP BY ALL
