-- Longest run of consecutive play days per listener.
WITH d AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL),
g AS (SELECT uid, day, day - CAST(row_number() OVER (PARTITION BY uid ORDER BY day) AS INTEGER) AS grp
      FROM d WHERE uid IS NOT NULL),
runs AS (SELECT uid, grp, count(*) AS len, min(day) AS start FROM g GROUP BY uid, grp),
best AS (SELECT uid, len, start, row_number() OVER (PARTITION BY uid ORDER BY len DESC, start) AS rn FROM runs)
SELECT b.uid AS user_id, t.play_days, CAST(b.len AS INTEGER) AS longest_streak, b.start AS streak_start
FROM best b JOIN (SELECT uid, sum(len) AS play_days FROM runs GROUP BY uid) t USING (uid) WHERE b.rn = 1
