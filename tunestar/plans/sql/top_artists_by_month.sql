-- Ten most played artists per calendar month.
WITH pairs AS (SELECT DISTINCT title, song_id, artist_id FROM song_catalog WHERE title IS NOT NULL AND song_id IS NOT NULL),
s AS (SELECT strftime(make_timestamp((a.ts // 1000) * 1000000), '%Y-%m') AS month, artist_id, count(*) AS plays
      FROM activity_log a JOIN pairs ON pairs.title = a.song WHERE a.page = 'NextSong' AND a.ts IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays
FROM s QUALIFY rank <= 10
