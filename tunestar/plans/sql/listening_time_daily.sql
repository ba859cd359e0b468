-- Plays, hours and listeners per UTC day and level.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level,
       count(*) AS plays, sum(length) / 3600.0 AS listening_hours,
       count(DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS listeners
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
