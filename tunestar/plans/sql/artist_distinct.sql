-- One artist row per artist id with the most common name, place and coordinates.
WITH d AS (SELECT DISTINCT * FROM (SELECT song_id, num_songs, CASE WHEN regexp_matches(artist_id, '^\s*$') THEN NULL ELSE artist_id END AS artist_id, artist_latitude, artist_longitude, CASE WHEN regexp_matches(artist_location, '^\s*$') THEN NULL ELSE artist_location END AS artist_location, CASE WHEN regexp_matches(artist_name, '^\s*$') THEN NULL ELSE artist_name END AS artist_name, CASE WHEN regexp_matches(title, '^\s*$') THEN NULL ELSE title END AS title, duration, year FROM song_catalog)),
n AS (SELECT artist_id, artist_name FROM (SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) rn
      FROM d WHERE artist_name IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id, artist_name) WHERE rn = 1),
l AS (SELECT artist_id, artist_location FROM (SELECT artist_id, artist_location, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) rn
      FROM d WHERE artist_location IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id, artist_location) WHERE rn = 1),
c AS (SELECT artist_id, artist_latitude, artist_longitude FROM (SELECT artist_id, artist_latitude, artist_longitude,
      row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) rn
      FROM d WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1),
s AS (SELECT artist_id, count(DISTINCT song_id) AS songs FROM d WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT s.artist_id, n.artist_name AS name, l.artist_location AS location, c.artist_latitude AS latitude, c.artist_longitude AS longitude, s.songs
FROM s LEFT JOIN n USING (artist_id) LEFT JOIN l USING (artist_id) LEFT JOIN c USING (artist_id)
