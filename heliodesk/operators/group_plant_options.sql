-- Each group's sorted plant options and its default plant.
WITH pairs AS (SELECT DISTINCT r."group", r.plant FROM (${report}) r)
SELECT "group",
       coalesce(list({'label': plant, 'value': plant} ORDER BY plant) FILTER (WHERE plant IS NOT NULL),
                []) AS plant_options,
       min(plant) AS default_plant
FROM pairs GROUP BY "group"
