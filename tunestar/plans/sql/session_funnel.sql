-- Logged sessions reaching each engagement stage.
WITH s AS (SELECT sessionId, bool_or(page = 'NextSong') AS played,
                  bool_or(page IN ('Thumbs Up', 'Add to Playlist', 'Add Friend')) AS engaged,
                  bool_or(page = 'Submit Upgrade') AS upgraded
           FROM activity_log WHERE sessionId IS NOT NULL GROUP BY sessionId),
t AS (SELECT count(*) AS active, count(*) FILTER (WHERE played) AS played,
             count(*) FILTER (WHERE engaged) AS engaged, count(*) FILTER (WHERE upgraded) AS upgraded FROM s)
SELECT 1 AS stage_order, 'active' AS stage, active AS sessions, active / active AS share FROM t
UNION ALL SELECT 2, 'played', played, played / active FROM t
UNION ALL SELECT 3, 'engaged', engaged, engaged / active FROM t
UNION ALL SELECT 4, 'upgraded', upgraded, upgraded / active FROM t
