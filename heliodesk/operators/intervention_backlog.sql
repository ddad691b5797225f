-- Interventions started, finished and under way per group name and UTC day.
WITH work AS (
    SELECT DISTINCT solarplant_id, startdatetime AS s, enddatetime AS e, invertername
    FROM monitorcomment WHERE enddatetime IS NULL OR enddatetime >= startdatetime
), members AS (
    SELECT DISTINCT l.solarplant_id, g.name
    FROM sitegroup_link l JOIN solarplant p ON p.id = l.solarplant_id JOIN sitegroup g ON g.id = l.sitegroup_id
), days AS (
    SELECT CAST(d AS DATE) AS day, timezone('UTC', d) AS midnight, timezone('UTC', d + INTERVAL 1 DAY) AS next
    FROM generate_series(TIMESTAMP $first_day, TIMESTAMP $last_day, INTERVAL 1 DAY) t(d)
)
SELECT n.name AS "group", day,
       count(s) FILTER (s >= midnight AND s < next) AS started,
       count(s) FILTER (e >= midnight AND e < next) AS finished,
       count(s) FILTER (s < next AND (e IS NULL OR e >= next)) AS under_way
FROM (SELECT DISTINCT name FROM sitegroup) n CROSS JOIN days
LEFT JOIN (SELECT name, s, e FROM work JOIN members USING (solarplant_id)) w ON w.name = n.name
GROUP BY ALL
