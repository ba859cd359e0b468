-- Per-listener activity summary.
WITH r AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid FROM activity_log)
SELECT uid AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs,
       count(DISTINCT sessionId) AS sessions,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listening_seconds,
       make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event
FROM r WHERE uid IS NOT NULL GROUP BY uid
