-- Distinct active and paying listeners per UTC day.
WITH r AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, CAST(make_timestamp(ts * 1000) AS DATE) AS day, level FROM activity_log WHERE ts IS NOT NULL
)
SELECT day, count(DISTINCT uid) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN uid END) AS paid_users
FROM r WHERE uid IS NOT NULL GROUP BY day
