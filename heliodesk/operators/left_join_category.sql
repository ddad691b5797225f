-- Every note with its category name, '' when there is none.
SELECT mc.id, mc.reason, mc.solarplant_id, mc.createdby_user_id, mc.monitorsubcategory_id,
       mc.invertername, mc.startdatetime, mc.enddatetime, mc.meterdate, mc.create_at,
       coalesce(m.name, '') AS reason_code
FROM monitorcomment mc LEFT JOIN monitorsubcategory m ON m.id = mc.monitorsubcategory_id
