-- Each note row matched with every reading of its plant on its meter day, picked per measure.
WITH numbered AS (
    SELECT row_number() OVER () AS note_row, * FROM monitorcomment
)
SELECT any_value(n.id) AS id, any_value(n.solarplant_id) AS solarplant_id,
       any_value(n.meterdate) AS meterdate, count(*) AS matched_readings,
       first(a.irradiation_value ORDER BY a.pr_datetime, a.irradiation_value)
           FILTER (WHERE a.irradiation_value IS NOT NULL) AS irradiation_value,
       first(a.capacity_operational ORDER BY a.pr_datetime, a.capacity_operational)
           FILTER (WHERE a.capacity_operational IS NOT NULL) AS capacity_operational,
       first(a.pr_acquisition ORDER BY a.pr_datetime, a.pr_acquisition)
           FILTER (WHERE a.pr_acquisition IS NOT NULL) AS pr_acquisition,
       first(a.energy_validated ORDER BY a.pr_datetime, a.energy_validated)
           FILTER (WHERE a.energy_validated IS NOT NULL) AS energy_validated
FROM numbered n
JOIN api1_monitor a
  ON a.solarplant_id = n.solarplant_id
 AND CAST(timezone('UTC', a.pr_datetime) AS DATE) = CAST(timezone('UTC', n.meterdate) AS DATE)
GROUP BY n.note_row
