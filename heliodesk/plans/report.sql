-- The intervention report: versions of a note are added up, then repeated for each group that the
-- plant is a member of.
WITH version AS (
    ${versions}
), intervention AS (
    SELECT solarplant_id, startdatetime, enddatetime, invertername, reason, author, category,
           min(create_at) AS entered,
           sum(irradiation) AS irradiation,
           sum(capacity) AS capacity,
           first(ratio ORDER BY create_at NULLS FIRST, ratio) FILTER (ratio IS NOT NULL) AS ratio,
           sum(energy) AS energy
    FROM version
    GROUP BY ALL
), membership AS (
    ${memberships}
)
SELECT startdatetime AS epoch, plant, "group", solarplant_id AS fk_id_plant,
       author AS assignee_name, entered AS creation_date, enddatetime AS closind_date,
       startdatetime AS planned_date, enddatetime AS planned_to,
       if(invertername = '', 'Plant', invertername) AS inverter_name, '' AS comment,
       category AS reason_code, reason AS description, irradiation AS irradiation_validated,
       capacity AS capacity_operational, ratio AS pr_operational, energy AS energy_validated
FROM intervention JOIN membership USING (solarplant_id)
