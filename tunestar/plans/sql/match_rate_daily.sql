-- Plays, matched plays, match rate and fan-out rows per UTC day.
WITH p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL),
r AS (SELECT title, count(*) AS n FROM song_catalog WHERE title IS NOT NULL GROUP BY title)
SELECT day, count(*) AS plays, count(r.n) AS matched, count(r.n) / count(*) AS match_rate,
       coalesce(sum(r.n), 0) AS fanout_rows
FROM p LEFT JOIN r ON r.title = p.song GROUP BY day
