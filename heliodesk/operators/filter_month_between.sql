-- Notes whose start month and end month (UTC) both lie in an inclusive range.
SELECT id, reason, solarplant_id, createdby_user_id, monitorsubcategory_id, invertername,
       startdatetime, enddatetime, meterdate, create_at
FROM monitorcomment
WHERE month(timezone('UTC', startdatetime)) BETWEEN ${m1} AND ${m2}
  AND month(timezone('UTC', enddatetime)) BETWEEN ${m1} AND ${m2}
