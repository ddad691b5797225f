-- Every version of every note, repeated for each group that the plant is a member of.
SELECT startdatetime AS epoch, enddatetime AS closind_date, solarplant_id AS fk_id_plant, plant,
       "group", author AS assignee_name, category AS reason_code, reason AS description,
       invertername, create_at AS creation_date, irradiation AS irradiation_validated,
       capacity AS capacity_operational, ratio AS pr_operational, energy AS energy_validated
FROM (${versions}) JOIN (${memberships}) USING (solarplant_id)
