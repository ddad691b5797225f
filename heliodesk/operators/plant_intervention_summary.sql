-- Interventions (report rows without the group, made distinct) and energy per plant.
-- Each group's copy of a row is summed separately here, so measures are compared rounded.
SELECT fk_id_plant, min(plant) AS plant, count(*) AS interventions,
       sum(energy) AS energy_validated
FROM (
    SELECT epoch, plant, fk_id_plant, assignee_name, creation_date, closind_date,
           planned_date, planned_to, inverter_name, comment, reason_code, description,
           round(irradiation_validated, 6), round(capacity_operational, 6),
           round(pr_operational, 6), round(energy_validated, 6),
           any_value(energy_validated) AS energy
    FROM (${report}) r
    GROUP BY ALL
)
GROUP BY fk_id_plant
