-- Display names held by at least two distinct ids, per dimension.
SELECT dimension, name, count(DISTINCT id) AS ids
FROM (
    SELECT 'plant' AS dimension, name, id FROM solarplant
    UNION ALL SELECT 'analyst', first_name || ' ' || last_name, id FROM app_user
    UNION ALL SELECT 'category', name, id FROM monitorsubcategory
    UNION ALL SELECT 'group', name, id FROM sitegroup
)
WHERE name IS NOT NULL
GROUP BY dimension, name
HAVING count(DISTINCT id) >= 2
