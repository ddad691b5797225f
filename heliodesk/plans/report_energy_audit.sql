-- The report's energy per group and plant, next to what the plant metered on the same days.
WITH noted AS (
    SELECT DISTINCT solarplant_id, CAST(timezone('UTC', meterdate) AS DATE) AS day
    FROM monitorcomment mc
    WHERE startdatetime > $lo AND enddatetime < $hi
      AND EXISTS (SELECT 1 FROM app_user u WHERE u.id = mc.createdby_user_id)
), once AS (
    SELECT solarplant_id, pr_datetime, min(energy_validated) AS energy FROM api1_monitor GROUP BY ALL
), metered AS (
    SELECT n.solarplant_id, count(DISTINCT day) AS note_days, sum(energy) AS metered_energy
    FROM noted n JOIN once o ON o.solarplant_id = n.solarplant_id AND CAST(timezone('UTC', pr_datetime) AS DATE) = day
    GROUP BY ALL
)
SELECT "group", fk_id_plant, note_days, sum(energy_validated) AS reported_energy, metered_energy
FROM ($report) r JOIN metered ON solarplant_id = fk_id_plant
GROUP BY ALL
