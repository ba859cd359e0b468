-- Listeners who cancelled, with level then and activity before.
WITH r AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid FROM activity_log WHERE ts IS NOT NULL),
c AS (SELECT uid, min(ts) AS churn_ts FROM r WHERE uid IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY uid),
l AS (SELECT c.uid, min(r.level) AS level FROM c JOIN r ON r.uid = c.uid AND r.ts = c.churn_ts
      AND r.page = 'Cancellation Confirmation' GROUP BY c.uid)
SELECT c.uid AS user_id, make_timestamp(c.churn_ts * 1000) AS churn_time, l.level,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.churn_ts) AS plays_before,
       count(DISTINCT CASE WHEN r.ts <= c.churn_ts THEN CAST(make_timestamp(r.ts * 1000) AS DATE) END) AS active_days
FROM c JOIN l ON l.uid = c.uid JOIN r ON r.uid = c.uid GROUP BY c.uid, c.churn_ts, l.level
