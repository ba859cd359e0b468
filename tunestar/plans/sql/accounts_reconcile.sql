-- Every listener classified by how the account compares with the latest logged profile.
WITH ev AS (SELECT CASE WHEN regexp_matches(artist, '^\s*$') THEN NULL ELSE artist END AS artist, CASE WHEN regexp_matches(auth, '^\s*$') THEN NULL ELSE auth END AS auth, CASE WHEN regexp_matches(firstName, '^\s*$') THEN NULL ELSE firstName END AS firstName, CASE WHEN regexp_matches(gender, '^\s*$') THEN NULL ELSE gender END AS gender, itemInSession, CASE WHEN regexp_matches(lastName, '^\s*$') THEN NULL ELSE lastName END AS lastName, length, CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level, CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE location END AS location, CASE WHEN regexp_matches(method, '^\s*$') THEN NULL ELSE method END AS method, CASE WHEN regexp_matches(page, '^\s*$') THEN NULL ELSE page END AS page, registration, sessionId, CASE WHEN regexp_matches(song, '^\s*$') THEN NULL ELSE song END AS song, status, ts, CASE WHEN regexp_matches(userAgent, '^\s*$') THEN NULL ELSE userAgent END AS userAgent, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS userId FROM activity_log), latest AS (SELECT uid, firstName, lastName, gender, level, ts, registration FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST, registration NULLS FIRST) AS rn FROM (SELECT *, userId AS uid FROM ev) WHERE uid IS NOT NULL) WHERE rn = 1)
SELECT coalesce(a.user_id, CAST(l.uid AS BIGINT)) AS user_id,
  CASE WHEN a.user_id IS NULL THEN 'no_account' WHEN l.uid IS NULL THEN 'no_activity'
       WHEN a.first_name IS DISTINCT FROM l.firstName OR a.last_name IS DISTINCT FROM l.lastName OR a.gender IS DISTINCT FROM l.gender THEN 'profile_changed'
       WHEN a.level IS DISTINCT FROM l.level THEN 'level_changed' ELSE 'in_sync' END AS status,
  a.level AS account_level, l.level AS log_level
FROM accounts a FULL JOIN latest l ON a.user_id = l.uid
