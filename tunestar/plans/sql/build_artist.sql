-- One artist row per catalog record, coordinates in whole degrees.
WITH cat AS (SELECT song_id, num_songs, CASE WHEN regexp_matches(artist_id, '^\s*$') THEN NULL ELSE artist_id END AS artist_id, artist_latitude, artist_longitude, CASE WHEN regexp_matches(artist_location, '^\s*$') THEN NULL ELSE artist_location END AS artist_location, CASE WHEN regexp_matches(artist_name, '^\s*$') THEN NULL ELSE artist_name END AS artist_name, CASE WHEN regexp_matches(title, '^\s*$') THEN NULL ELSE title END AS title, duration, year FROM song_catalog)
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(CAST(artist_latitude AS DECIMAL(18,0)) AS DOUBLE) AS latitude,
       CAST(CAST(artist_longitude AS DECIMAL(18,0)) AS DOUBLE) AS longitude FROM cat
