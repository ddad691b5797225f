-- The report's output columns in query order with their types.
SELECT CAST(position AS INTEGER) AS position, col_name, data_type
FROM (VALUES
    (1, 'epoch', 'timestamp'),
    (2, 'plant', 'string'),
    (3, 'group', 'string'),
    (4, 'fk_id_plant', 'bigint'),
    (5, 'assignee_name', 'string'),
    (6, 'creation_date', 'timestamp'),
    (7, 'closind_date', 'timestamp'),
    (8, 'planned_date', 'timestamp'),
    (9, 'planned_to', 'timestamp'),
    (10, 'inverter_name', 'string'),
    (11, 'comment', 'string'),
    (12, 'reason_code', 'string'),
    (13, 'description', 'string'),
    (14, 'irradiation_validated', 'double'),
    (15, 'capacity_operational', 'double'),
    (16, 'pr_operational', 'double'),
    (17, 'energy_validated', 'double')
) AS columns_of_report(position, col_name, data_type)
