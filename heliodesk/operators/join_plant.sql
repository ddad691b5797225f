-- Notes with their plant's name; unknown plants drop out.
SELECT mc.id, mc.reason, mc.solarplant_id, mc.createdby_user_id, mc.monitorsubcategory_id,
       mc.invertername, mc.startdatetime, mc.enddatetime, mc.meterdate, mc.create_at,
       s.name AS plant
FROM monitorcomment mc JOIN solarplant s ON s.id = mc.solarplant_id
