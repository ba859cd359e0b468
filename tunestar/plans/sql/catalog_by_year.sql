-- Distinct songs, artists and mean duration per release year.
WITH d AS (SELECT DISTINCT * FROM song_catalog),
a AS (SELECT year, avg(duration) AS avg_duration FROM (SELECT DISTINCT year, song_id, duration FROM d WHERE duration IS NOT NULL) GROUP BY year)
SELECT d.year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists, any_value(a.avg_duration) AS avg_duration
FROM d LEFT JOIN a ON a.year IS NOT DISTINCT FROM d.year GROUP BY d.year
