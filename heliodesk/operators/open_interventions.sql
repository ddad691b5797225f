-- Interventions without an end, with their plant name.
SELECT o.solarplant_id, o.startdatetime, o.invertername, o.reason, s.name AS plant,
       o.meter_days, o.first_created
FROM (
    SELECT solarplant_id, startdatetime, invertername, reason,
           count(DISTINCT meterdate) AS meter_days, min(create_at) AS first_created
    FROM monitorcomment WHERE enddatetime IS NULL
    GROUP BY solarplant_id, startdatetime, invertername, reason
) o LEFT JOIN solarplant s ON s.id = o.solarplant_id
