-- Runs of days on which a plant missed its normal energy and no note was written.
WITH readings AS (
    SELECT solarplant_id, pr_datetime, min(irradiation_value) AS i, min(capacity_operational) AS c,
           min(energy_validated) AS e
    FROM api1_monitor GROUP BY ALL
), days AS (
    SELECT solarplant_id, CAST(timezone('UTC', pr_datetime) AS DATE) AS day, sum(e) AS energy, sum(i * c) AS potential
    FROM readings WHERE i > 0 AND c > 0 AND e IS NOT NULL GROUP BY ALL
), normals AS (
    SELECT solarplant_id, median(energy / potential) AS normal FROM days GROUP BY ALL
), missed AS (
    SELECT solarplant_id, day, normal * potential - energy AS lost
    FROM days d JOIN normals USING (solarplant_id)
    WHERE normal > 0 AND energy < $share * normal * potential AND NOT EXISTS (
        SELECT 1 FROM monitorcomment mc
        WHERE mc.solarplant_id = d.solarplant_id AND CAST(timezone('UTC', meterdate) AS DATE) = day)
), marked AS (
    SELECT *, day - lag(day) OVER w IS DISTINCT FROM 1 AS opens FROM missed WINDOW w AS (PARTITION BY solarplant_id ORDER BY day)
), numbered AS (
    SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY solarplant_id ORDER BY day) AS run FROM marked
)
SELECT solarplant_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(lost) AS lost_energy
FROM numbered GROUP BY solarplant_id, run
