-- Twenty most played catalog songs.
WITH pairs AS (SELECT DISTINCT title, song_id FROM song_catalog WHERE title IS NOT NULL AND song_id IS NOT NULL),
s AS (SELECT song_id, min(title) AS title, count(*) AS plays FROM activity_log a JOIN pairs ON pairs.title = a.song
      WHERE a.page = 'NextSong' GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, title, plays FROM s
QUALIFY rank <= 20
