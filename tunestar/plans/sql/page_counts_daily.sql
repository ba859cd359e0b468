-- Events, listeners and logged-out events per UTC day and page.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, page, count(*) AS events,
       count(DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS listeners,
       count(*) FILTER (WHERE auth = 'Logged Out') AS logged_out
FROM activity_log WHERE ts IS NOT NULL GROUP BY 1, 2
