-- Report rows added and removed between two snapshots, as multisets. Each snapshot's sums are
-- computed separately here, so measures are compared rounded.
WITH old_rows AS (
    SELECT * REPLACE (round(irradiation_validated, 6) AS irradiation_validated,
                      round(capacity_operational, 6) AS capacity_operational,
                      round(pr_operational, 6) AS pr_operational,
                      round(energy_validated, 6) AS energy_validated)
    FROM (${old_report})
), new_rows AS (
    SELECT * REPLACE (round(irradiation_validated, 6) AS irradiation_validated,
                      round(capacity_operational, 6) AS capacity_operational,
                      round(pr_operational, 6) AS pr_operational,
                      round(energy_validated, 6) AS energy_validated)
    FROM (${new_report})
)
SELECT *, 'added' AS change FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
