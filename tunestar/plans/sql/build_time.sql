-- One time row per distinct event second; weekday repeats the day of month.
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM activity_log)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(day(start_time) AS INTEGER) AS weekday FROM s
