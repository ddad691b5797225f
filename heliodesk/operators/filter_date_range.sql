-- Notes strictly between two UTC midnights; repeats kept.
SELECT id, reason, solarplant_id, createdby_user_id, monitorsubcategory_id, invertername,
       startdatetime, enddatetime, meterdate, create_at
FROM monitorcomment
WHERE startdatetime > ${lo} AND enddatetime < ${hi}
