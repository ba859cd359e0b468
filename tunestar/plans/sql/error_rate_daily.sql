-- Requests, errors and redirects per UTC day.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       (count(*) FILTER (WHERE status >= 400)) / count(*) AS error_rate
FROM activity_log WHERE ts IS NOT NULL GROUP BY 1
