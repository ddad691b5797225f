-- Note rows no report can show, with the first failing link.
SELECT id, solarplant_id, meterdate,
       CASE
         WHEN NOT EXISTS (SELECT 1 FROM solarplant s WHERE s.id = mc.solarplant_id) THEN 'no plant'
         WHEN NOT EXISTS (SELECT 1 FROM app_user u WHERE u.id = mc.createdby_user_id) THEN 'no user'
         WHEN NOT EXISTS (
             SELECT 1 FROM api1_monitor a
             WHERE a.solarplant_id = mc.solarplant_id
               AND CAST(timezone('UTC', a.pr_datetime) AS DATE)
                   = CAST(timezone('UTC', mc.meterdate) AS DATE)) THEN 'no telemetry'
         WHEN NOT EXISTS (
             SELECT 1 FROM sitegroup_link l JOIN sitegroup g ON g.id = l.sitegroup_id
             WHERE l.solarplant_id = mc.solarplant_id) THEN 'no group'
       END AS drop_reason
FROM monitorcomment mc
WHERE drop_reason IS NOT NULL
