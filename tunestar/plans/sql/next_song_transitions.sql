-- Consecutive plays within a session, ordered by itemInSession, ts, song.
WITH p AS (SELECT DISTINCT * FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
o AS (SELECT song AS from_song, lead(song) OVER (PARTITION BY sessionId ORDER BY itemInSession, ts NULLS FIRST, song) AS to_song FROM p)
SELECT from_song, to_song, count(*) AS transitions FROM o WHERE to_song IS NOT NULL GROUP BY 1, 2
