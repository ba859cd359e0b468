-- Rows that would break each required star-table column.
WITH ev AS (SELECT ts, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level, sessionId, CASE WHEN regexp_matches(song, '^\s*$') THEN NULL ELSE song END AS song, page FROM activity_log),
cat AS (SELECT CASE WHEN regexp_matches(song_id, '^\s*$') THEN NULL ELSE song_id END AS song_id, CASE WHEN regexp_matches(title, '^\s*$') THEN NULL ELSE title END AS title, CASE WHEN regexp_matches(artist_id, '^\s*$') THEN NULL ELSE artist_id END AS artist_id, duration,
               CASE WHEN regexp_matches(artist_name, '^\s*$') THEN NULL ELSE artist_name END AS artist_name FROM song_catalog),
m AS (SELECT * FROM ev WHERE page = 'NextSong' AND song IN (SELECT title FROM cat WHERE title IS NOT NULL))
SELECT 'songplay' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS violations FROM m
UNION ALL SELECT 'songplay', 'user_id', count(*) FILTER (WHERE uid IS NULL) FROM m
UNION ALL SELECT 'songplay', 'level', count(*) FILTER (WHERE level IS NULL) FROM m
UNION ALL SELECT 'songplay', 'session_id', count(*) FILTER (WHERE sessionId IS NULL) FROM m
UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM ev
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE ts IS NULL) FROM ev
UNION ALL SELECT 'song', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM cat
UNION ALL SELECT 'song', 'title', count(*) FILTER (WHERE title IS NULL) FROM cat
UNION ALL SELECT 'song', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM cat
UNION ALL SELECT 'song', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM cat
UNION ALL SELECT 'artist', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM cat
UNION ALL SELECT 'artist', 'name', count(*) FILTER (WHERE artist_name IS NULL) FROM cat
