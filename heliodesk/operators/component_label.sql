-- Each distinct raw inverter name with its display label.
SELECT invertername, CASE WHEN invertername = '' THEN 'Plant' ELSE invertername END AS inverter_name
FROM (SELECT DISTINCT invertername FROM monitorcomment)
