-- Time rows with true day of week (Sunday 0) and the ISO week-numbering year.
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM activity_log WHERE ts IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday,
       CAST(isoyear(start_time) AS INTEGER) AS week_year FROM s
