-- Row count of each copied source table.
SELECT 'monitorcomment' AS table_name, count(*) AS row_count FROM monitorcomment
UNION ALL SELECT 'api1_monitor', count(*) FROM api1_monitor
UNION ALL SELECT 'solarplant', count(*) FROM solarplant
UNION ALL SELECT 'app_user', count(*) FROM app_user
UNION ALL SELECT 'monitorsubcategory', count(*) FROM monitorsubcategory
UNION ALL SELECT 'sitegroup_link', count(*) FROM sitegroup_link
UNION ALL SELECT 'sitegroup', count(*) FROM sitegroup
