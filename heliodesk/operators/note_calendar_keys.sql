-- Calendar keys of each note row, in UTC.
SELECT id,
       CAST(timezone('UTC', meterdate) AS DATE) AS meter_day,
       CAST(month(timezone('UTC', startdatetime)) AS INTEGER) AS start_month,
       CAST(month(timezone('UTC', enddatetime)) AS INTEGER) AS end_month,
       CAST(year(timezone('UTC', startdatetime)) AS INTEGER) AS start_year
FROM monitorcomment
