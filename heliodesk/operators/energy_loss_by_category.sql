-- Monthly energy lost per plant against its median day, by the categories of each day's notes.
WITH readings AS (
    SELECT solarplant_id, pr_datetime, min(irradiation_value) AS i, min(capacity_operational) AS c,
           min(energy_validated) AS e
    FROM api1_monitor GROUP BY ALL
), days AS (
    SELECT solarplant_id, CAST(timezone('UTC', pr_datetime) AS DATE) AS day, sum(e) AS energy, sum(i * c) AS potential
    FROM readings WHERE i > 0 AND c > 0 AND e IS NOT NULL GROUP BY ALL
), normals AS (
    SELECT solarplant_id, median(energy / potential) AS normal FROM days GROUP BY ALL
), noted AS (
    SELECT DISTINCT mc.solarplant_id, CAST(timezone('UTC', meterdate) AS DATE) AS day, coalesce(s.name, '') AS category
    FROM monitorcomment mc LEFT JOIN monitorsubcategory s ON s.id = mc.monitorsubcategory_id
)
SELECT solarplant_id, CAST(date_trunc('month', day) AS DATE) AS month, category, count(*) AS days,
       round(sum(share), 3) AS lost_energy
FROM (
    SELECT d.solarplant_id, d.day, n.category,
           greatest(normal * potential - energy, 0) / count(*) OVER (PARTITION BY d.solarplant_id, d.day) AS share
    FROM days d JOIN normals USING (solarplant_id)
    LEFT JOIN noted n ON n.solarplant_id = d.solarplant_id AND n.day = d.day
)
GROUP BY ALL
