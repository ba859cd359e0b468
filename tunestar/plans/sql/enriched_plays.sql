-- Fact rows with the latest profile, song title and most common artist name.
WITH ev AS (SELECT CASE WHEN regexp_matches(artist, '^\s*$') THEN NULL ELSE artist END AS artist, CASE WHEN regexp_matches(auth, '^\s*$') THEN NULL ELSE auth END AS auth, CASE WHEN regexp_matches(firstName, '^\s*$') THEN NULL ELSE firstName END AS firstName, CASE WHEN regexp_matches(gender, '^\s*$') THEN NULL ELSE gender END AS gender, itemInSession, CASE WHEN regexp_matches(lastName, '^\s*$') THEN NULL ELSE lastName END AS lastName, length, CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level, CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE location END AS location, CASE WHEN regexp_matches(method, '^\s*$') THEN NULL ELSE method END AS method, CASE WHEN regexp_matches(page, '^\s*$') THEN NULL ELSE page END AS page, registration, sessionId, CASE WHEN regexp_matches(song, '^\s*$') THEN NULL ELSE song END AS song, status, ts, CASE WHEN regexp_matches(userAgent, '^\s*$') THEN NULL ELSE userAgent END AS userAgent, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS userId FROM activity_log), cat AS (SELECT song_id, num_songs, CASE WHEN regexp_matches(artist_id, '^\s*$') THEN NULL ELSE artist_id END AS artist_id, artist_latitude, artist_longitude, CASE WHEN regexp_matches(artist_location, '^\s*$') THEN NULL ELSE artist_location END AS artist_location, CASE WHEN regexp_matches(artist_name, '^\s*$') THEN NULL ELSE artist_name END AS artist_name, CASE WHEN regexp_matches(title, '^\s*$') THEN NULL ELSE title END AS title, duration, year FROM song_catalog), latest AS (SELECT uid, firstName, lastName, gender, level, ts, registration FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST, registration NULLS FIRST) AS rn FROM (SELECT *, userId AS uid FROM ev) WHERE uid IS NOT NULL) WHERE rn = 1),
titles AS (SELECT song_id, min(title) AS title FROM cat WHERE song_id IS NOT NULL GROUP BY song_id),
d AS (SELECT DISTINCT * FROM cat),
n AS (SELECT artist_id, artist_name FROM (SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) rn
      FROM d WHERE artist_name IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id, artist_name) WHERE rn = 1),
f AS (SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level, c.song_id, c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM ev e JOIN cat c ON e.song = c.title WHERE e.page = 'NextSong')
SELECT f.start_time, f.user_id, l.firstName AS first_name, l.lastName AS last_name, l.gender, f.level, f.song_id, t.title,
       f.artist_id, n.artist_name, f.session_id, f.location
FROM f LEFT JOIN latest l ON l.uid = f.user_id LEFT JOIN titles t ON t.song_id = f.song_id LEFT JOIN n ON n.artist_id = f.artist_id
