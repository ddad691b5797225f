-- Finished interventions per category name, and how many were followed by one of the same kind.
WITH work AS (
    SELECT DISTINCT solarplant_id AS plant, CASE invertername WHEN '' THEN 'Plant' ELSE invertername END AS component,
           c.name AS category, startdatetime AS s, enddatetime AS e
    FROM monitorcomment mc JOIN monitorsubcategory c ON c.id = mc.monitorsubcategory_id
    WHERE solarplant_id IS NOT NULL AND invertername IS NOT NULL
), followed AS (
    SELECT category, e,
           (SELECT min(n.s) FROM work n
            WHERE n.plant = w.plant AND n.component = w.component AND n.category = w.category
              AND n.s > w.e AND n.s <= w.e + INTERVAL $hours HOUR) AS next
    FROM work w WHERE e >= s AND e <= $as_of - INTERVAL $hours HOUR
)
SELECT category, count(*) AS finished, count(next) AS recurred,
       sum(epoch_us(next) - epoch_us(e)) / 3.6e9 / nullif(count(next), 0) AS mean_hours
FROM followed GROUP BY category
