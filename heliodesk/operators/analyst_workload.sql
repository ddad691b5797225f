-- Report rows and distinct plants per analyst name.
SELECT assignee_name, count(*) AS report_rows, count(DISTINCT fk_id_plant) AS plants
FROM (${report}) r GROUP BY assignee_name
