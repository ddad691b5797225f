-- One row per note id: the greatest by entry time, then by the other columns in table order,
-- NULLs lowest.
SELECT id, reason, solarplant_id, createdby_user_id, monitorsubcategory_id, invertername,
       startdatetime, enddatetime, meterdate, create_at
FROM monitorcomment
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY create_at DESC NULLS LAST, reason DESC NULLS LAST, solarplant_id DESC NULLS LAST,
             createdby_user_id DESC NULLS LAST, monitorsubcategory_id DESC NULLS LAST,
             invertername DESC NULLS LAST, startdatetime DESC NULLS LAST,
             enddatetime DESC NULLS LAST, meterdate DESC NULLS LAST) = 1
