-- Sessions split by more than thirty minutes of inactivity.
WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, ts, page FROM activity_log WHERE ts IS NOT NULL),
o AS (SELECT uid, ts, page, lag(ts) OVER (PARTITION BY uid ORDER BY ts) AS prev FROM r WHERE uid IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT uid AS user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY uid, sid
