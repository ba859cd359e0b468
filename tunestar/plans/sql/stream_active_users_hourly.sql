-- Distinct active and paying listeners per UTC hour of event time.
WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, ts, level FROM activity_log WHERE ts IS NOT NULL)
SELECT make_timestamp((ts // 3600000) * 3600000000) AS hour_start, count(DISTINCT uid) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN uid END) AS paid_users
FROM r WHERE uid IS NOT NULL GROUP BY 1
