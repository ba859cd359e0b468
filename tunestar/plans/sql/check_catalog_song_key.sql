-- Song ids that are NULL or held by several records.
SELECT song_id, count(*) AS records,
       count(DISTINCT (song_id, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, title, duration, year)) AS distinct_versions
FROM song_catalog GROUP BY song_id HAVING song_id IS NULL OR count(*) >= 2
