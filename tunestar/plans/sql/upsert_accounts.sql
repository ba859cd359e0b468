-- Accounts merged with the latest logged profile when it is newer.
WITH ev AS (SELECT CASE WHEN regexp_matches(artist, '^\s*$') THEN NULL ELSE artist END AS artist, CASE WHEN regexp_matches(auth, '^\s*$') THEN NULL ELSE auth END AS auth, CASE WHEN regexp_matches(firstName, '^\s*$') THEN NULL ELSE firstName END AS firstName, CASE WHEN regexp_matches(gender, '^\s*$') THEN NULL ELSE gender END AS gender, itemInSession, CASE WHEN regexp_matches(lastName, '^\s*$') THEN NULL ELSE lastName END AS lastName, length, CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS level, CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE location END AS location, CASE WHEN regexp_matches(method, '^\s*$') THEN NULL ELSE method END AS method, CASE WHEN regexp_matches(page, '^\s*$') THEN NULL ELSE page END AS page, registration, sessionId, CASE WHEN regexp_matches(song, '^\s*$') THEN NULL ELSE song END AS song, status, ts, CASE WHEN regexp_matches(userAgent, '^\s*$') THEN NULL ELSE userAgent END AS userAgent, TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS userId FROM activity_log), latest AS (SELECT uid, firstName, lastName, gender, level, ts, registration FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST, registration NULLS FIRST) AS rn FROM (SELECT *, userId AS uid FROM ev) WHERE uid IS NOT NULL) WHERE rn = 1),
m AS (SELECT coalesce(a.user_id, CAST(l.uid AS BIGINT)) AS uid_, a.user_id IS NOT NULL AS has_acc, l.uid IS NOT NULL AS has_ev,
        a.first_name, a.last_name, a.gender, a.level, a.registered_at, a.updated_at,
        l.firstName, l.lastName, l.gender AS lgender, l.level AS llevel,
        make_timestamp(l.ts * 1000) AS ltime, make_timestamp(CAST(l.registration AS BIGINT) * 1000) AS lreg
      FROM accounts a FULL JOIN latest l ON a.user_id = l.uid),
t AS (SELECT *, coalesce(has_ev AND (NOT has_acc OR ltime > updated_at), false) AS take FROM m)
SELECT uid_ AS user_id,
  CASE WHEN take THEN firstName ELSE first_name END AS first_name,
  CASE WHEN take THEN lastName ELSE last_name END AS last_name,
  CASE WHEN take THEN lgender ELSE gender END AS gender,
  CASE WHEN take THEN llevel ELSE level END AS level,
  CASE WHEN has_acc THEN registered_at ELSE lreg END AS registered_at,
  CASE WHEN take THEN ltime ELSE updated_at END AS updated_at
FROM t
