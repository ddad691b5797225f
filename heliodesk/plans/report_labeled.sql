-- A report with the dashboard's labels, in display order.
SELECT plant AS "Project Name",
       fk_id_plant AS "Plant ID",
       assignee_name AS "Technical Analyst",
       "group" AS "Group Name",
       creation_date AS "Intervention Creation",
       epoch AS "Intervention Start",
       closind_date AS "Intervention End",
       planned_date AS "Intervention Planned Start",
       planned_to AS "Intervention Planned End",
       inverter_name AS "Component",
       capacity_operational AS "Capacity",
       reason_code AS "Intervention Category",
       description AS "Intervention Description",
       comment AS "Intervention Notes",
       irradiation_validated AS "Validated Irradiation",
       energy_validated AS "Validated Energy",
       pr_operational AS "PR"
FROM (${report})
