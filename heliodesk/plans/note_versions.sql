-- What was entered together: one row per intervention and entry time for the notes that pass a
-- condition, with the earliest known value of each measure on the meter days it covers.
-- DuckDB dialect, over the source tables registered under their own names.
WITH day_reading AS (
    SELECT solarplant_id,
           CAST(timezone('UTC', pr_datetime) AS DATE) AS day,
           min({'at': pr_datetime, 'is': irradiation_value}) FILTER (irradiation_value IS NOT NULL) AS irradiation,
           min({'at': pr_datetime, 'is': capacity_operational}) FILTER (capacity_operational IS NOT NULL) AS capacity,
           min({'at': pr_datetime, 'is': pr_acquisition}) FILTER (pr_acquisition IS NOT NULL) AS ratio,
           min({'at': pr_datetime, 'is': energy_validated}) FILTER (energy_validated IS NOT NULL) AS energy
    FROM api1_monitor
    GROUP BY ALL
), note AS (
    SELECT *, CAST(timezone('UTC', meterdate) AS DATE) AS day FROM monitorcomment WHERE ${note_filter}
), author AS (
    SELECT id AS createdby_user_id, first_name || ' ' || last_name AS author FROM app_user
), category AS (
    SELECT id AS monitorsubcategory_id, name AS category FROM monitorsubcategory
)
SELECT solarplant_id, startdatetime, enddatetime, invertername, reason, author,
       coalesce(category, '') AS category, create_at,
       min(irradiation)['is'] AS irradiation,
       min(capacity)['is'] AS capacity,
       min(ratio)['is'] AS ratio,
       min(energy)['is'] AS energy
FROM note
JOIN day_reading USING (solarplant_id, day)
JOIN author USING (createdby_user_id)
LEFT JOIN category USING (monitorsubcategory_id)
GROUP BY ALL
