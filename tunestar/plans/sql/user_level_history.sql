-- Subscription level validity intervals per listener.
WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, ts, sessionId, itemInSession,
                  CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS lvl
           FROM activity_log WHERE ts IS NOT NULL),
o AS (SELECT *, lag(lvl) OVER (PARTITION BY uid ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST, lvl) AS prev
      FROM r WHERE uid IS NOT NULL AND lvl IS NOT NULL),
ch AS (SELECT * FROM o WHERE prev IS NULL OR prev <> lvl),
x AS (SELECT uid, lvl, ts, lead(ts) OVER (PARTITION BY uid ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST, lvl) AS nxt FROM ch)
SELECT uid AS user_id, lvl AS level, make_timestamp(ts * 1000) AS valid_from, make_timestamp(nxt * 1000) AS valid_to,
       nxt IS NULL AS is_current FROM x
