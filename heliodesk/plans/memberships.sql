-- The groups of every plant by name, each once.
SELECT DISTINCT solarplant_id, solarplant.name AS plant, sitegroup.name AS "group"
FROM sitegroup_link
JOIN sitegroup ON sitegroup.id = sitegroup_id
JOIN solarplant ON solarplant.id = solarplant_id
