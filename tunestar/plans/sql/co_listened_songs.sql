-- Title pairs played in at least five common sessions.
WITH s AS (SELECT DISTINCT sessionId, song FROM activity_log WHERE page = 'NextSong' AND song IS NOT NULL AND sessionId IS NOT NULL)
SELECT a.song AS title_a, b.song AS title_b, count(*) AS sessions
FROM s a JOIN s b ON a.sessionId = b.sessionId AND a.song < b.song GROUP BY 1, 2 HAVING count(*) >= 5
