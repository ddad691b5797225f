-- Row count of each source table and the number of its columns the report reads.
SELECT 'monitorcomment' AS table_name, count(*) AS row_count, 9 AS columns FROM monitorcomment
UNION ALL SELECT 'api1_monitor', count(*), 6 FROM api1_monitor
UNION ALL SELECT 'solarplant', count(*), 2 FROM solarplant
UNION ALL SELECT 'app_user', count(*), 3 FROM app_user
UNION ALL SELECT 'monitorsubcategory', count(*), 2 FROM monitorsubcategory
UNION ALL SELECT 'sitegroup_link', count(*), 2 FROM sitegroup_link
UNION ALL SELECT 'sitegroup', count(*), 2 FROM sitegroup
