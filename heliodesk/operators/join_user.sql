-- Notes with their author's full name; unknown authors drop out.
SELECT mc.id, mc.reason, mc.solarplant_id, mc.createdby_user_id, mc.monitorsubcategory_id,
       mc.invertername, mc.startdatetime, mc.enddatetime, mc.meterdate, mc.create_at,
       u.first_name || ' ' || u.last_name AS assignee_name
FROM monitorcomment mc JOIN app_user u ON u.id = mc.createdby_user_id
