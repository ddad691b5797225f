-- Rows breaking each basic rule of the note table.
SELECT 'replayed' AS rule,
       (SELECT count(*) FROM monitorcomment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monitorcomment)) AS violating_rows
UNION ALL SELECT 'end_before_start', count(*) FROM monitorcomment WHERE enddatetime < startdatetime
UNION ALL SELECT 'open', count(*) FROM monitorcomment WHERE enddatetime IS NULL
UNION ALL SELECT 'meter_not_midnight', count(*) FROM monitorcomment
          WHERE meterdate <> date_trunc('day', timezone('UTC', meterdate)) AT TIME ZONE 'UTC'
UNION ALL SELECT 'no_create_at', count(*) FROM monitorcomment WHERE create_at IS NULL
UNION ALL SELECT 'no_plant', count(*) FROM monitorcomment WHERE solarplant_id IS NULL
