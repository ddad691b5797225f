-- Interventions with more distinct meter days than distinct entry times.
SELECT * FROM (
    SELECT solarplant_id, createdby_user_id, monitorsubcategory_id, invertername, reason,
           startdatetime, enddatetime,
           count(DISTINCT CAST(timezone('UTC', meterdate) AS DATE)) AS meter_days,
           count(DISTINCT create_at) AS entry_times
    FROM monitorcomment
    GROUP BY solarplant_id, createdby_user_id, monitorsubcategory_id, invertername, reason,
             startdatetime, enddatetime
) WHERE meter_days > entry_times
