-- Notes that started (UTC) in one of the listed years.
SELECT id, reason, solarplant_id, createdby_user_id, monitorsubcategory_id, invertername,
       startdatetime, enddatetime, meterdate, create_at
FROM monitorcomment
WHERE year(timezone('UTC', startdatetime)) IN (${years})
