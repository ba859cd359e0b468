-- Plays and distinct listeners per UTC minute of event time.
SELECT make_timestamp((ts // 60000) * 60000000) AS window_start, count(*) AS plays, count(DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS listeners
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
