-- Plant instants with at least two distinct readings.
SELECT solarplant_id, pr_datetime, sum(copies) AS rows, count(*) AS versions,
       max(energy_validated) - min(energy_validated) AS energy_spread
FROM (
    SELECT solarplant_id, pr_datetime, irradiation_value, capacity_operational, pr_acquisition,
           energy_validated, count(*) AS copies
    FROM api1_monitor
    GROUP BY ALL
)
GROUP BY solarplant_id, pr_datetime
HAVING count(*) >= 2
