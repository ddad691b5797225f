-- Distinct existing plant-to-group links with both names.
SELECT DISTINCT l.solarplant_id, s.name AS plant, l.sitegroup_id, g.name AS "group"
FROM sitegroup_link l
JOIN solarplant s ON s.id = l.solarplant_id
JOIN sitegroup g ON g.id = l.sitegroup_id
