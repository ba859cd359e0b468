-- Plays and listeners by UTC hour and level (blank level as NULL).
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level,
       count(*) AS plays, count(DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS listeners
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
