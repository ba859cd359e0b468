-- Listeners first seen each day, by level at first sight.
WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, ts, sessionId, itemInSession,
                  CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE level END AS lvl
           FROM activity_log WHERE ts IS NOT NULL),
f AS (SELECT uid, ts, lvl, row_number() OVER (PARTITION BY uid ORDER BY ts, sessionId NULLS FIRST,
             itemInSession NULLS FIRST, lvl NULLS FIRST) AS rn FROM r WHERE uid IS NOT NULL)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, lvl AS level, count(*) AS new_listeners
FROM f WHERE rn = 1 GROUP BY 1, 2
