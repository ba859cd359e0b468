-- Plays and listeners per location (blank as NULL).
SELECT CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE location END AS location,
       count(*) AS plays, count(DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS listeners
FROM activity_log WHERE page = 'NextSong' GROUP BY 1
