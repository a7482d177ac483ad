SELECT source.date + 2 AS date,
       dayofweek(source.date)::INTEGER AS day_of_week_num,
       dayname(source.date + 2) AS day_of_week
FROM calendar_dates AS source
WHERE source.date >= DATE '2020-09-07'
