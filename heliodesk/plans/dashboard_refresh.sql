-- Note rows by what becomes of them in the full report.
WITH outcomes AS (
    SELECT CASE
             WHEN enddatetime IS NULL THEN 'open'
             WHEN NOT (startdatetime > $lo AND enddatetime < $hi) THEN 'out of range'
             WHEN solarplant_id IS NULL OR solarplant_id NOT IN (SELECT id FROM solarplant) THEN 'no plant'
             WHEN createdby_user_id IS NULL OR createdby_user_id NOT IN (SELECT id FROM app_user) THEN 'no user'
             WHEN (solarplant_id, CAST(timezone('UTC', meterdate) AS DATE)) NOT IN (
                 SELECT (solarplant_id, CAST(timezone('UTC', pr_datetime) AS DATE)) FROM api1_monitor) THEN 'no telemetry'
             WHEN solarplant_id NOT IN (
                 SELECT solarplant_id FROM sitegroup_link
                 WHERE sitegroup_id IN (SELECT id FROM sitegroup)) THEN 'no group'
             ELSE 'reported'
           END AS outcome
    FROM monitorcomment
)
SELECT name AS outcome, count(outcomes.outcome) AS note_rows
FROM (VALUES ('open'), ('out of range'), ('no plant'), ('no user'), ('no telemetry'), ('no group'), ('reported')) v(name)
LEFT JOIN outcomes ON outcomes.outcome = name
GROUP BY name
