-- Report rows of the plants named like the given plant ids, for one component label.
SELECT * FROM (${report}) r
WHERE r.plant IN (SELECT name FROM solarplant WHERE id IN (${plant_ids}))
  AND r.inverter_name = ${inverter}
