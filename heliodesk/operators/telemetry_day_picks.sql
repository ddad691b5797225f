-- One row per plant and UTC day: each measure's earliest non-NULL value, and the row count.
SELECT solarplant_id, CAST(timezone('UTC', pr_datetime) AS DATE) AS day,
       first(irradiation_value ORDER BY pr_datetime, irradiation_value)
           FILTER (WHERE irradiation_value IS NOT NULL) AS irradiation_value,
       first(capacity_operational ORDER BY pr_datetime, capacity_operational)
           FILTER (WHERE capacity_operational IS NOT NULL) AS capacity_operational,
       first(pr_acquisition ORDER BY pr_datetime, pr_acquisition)
           FILTER (WHERE pr_acquisition IS NOT NULL) AS pr_acquisition,
       first(energy_validated ORDER BY pr_datetime, energy_validated)
           FILTER (WHERE energy_validated IS NOT NULL) AS energy_validated,
       count(*) AS readings
FROM api1_monitor
GROUP BY 1, 2
