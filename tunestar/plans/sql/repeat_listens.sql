-- Listener and title pairs played at least three times.
WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, song, ts FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND ts IS NOT NULL)
SELECT uid AS user_id, song, count(*) AS plays, make_timestamp(min(ts) * 1000) AS first_play,
       make_timestamp(max(ts) * 1000) AS last_play
FROM r WHERE uid IS NOT NULL GROUP BY uid, song HAVING count(*) >= 3
