-- One users row per event.
WITH ev AS (SELECT CASE WHEN regexp_matches(artist, '^\s*$') THEN NULL ELSE artist END AS artist, CASE WHEN regexp_matches(auth, '^\s*$') THEN NULL ELSE auth END AS auth, CASE WHEN regexp_matches(firstName, '^\s*$') THEN NULL ELSE firstName END AS firstName, CASE WHEN regexp_matches(gender, '^\s*$') THEN NULL ELSE gender END AS gender, itemInSession, CASE WHEN regexp_matches(lastName, '^\s*$') THEN NULL ELSE lastName END AS lastName, length, CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level, CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE location END AS location, CASE WHEN regexp_matches(method, '^\s*$') THEN NULL ELSE method END AS method, CASE WHEN regexp_matches(page, '^\s*$') THEN NULL ELSE page END AS page, registration, sessionId, CASE WHEN regexp_matches(song, '^\s*$') THEN NULL ELSE song END AS song, status, ts, CASE WHEN regexp_matches(userAgent, '^\s*$') THEN NULL ELSE userAgent END AS userAgent, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS userId FROM activity_log)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM ev
