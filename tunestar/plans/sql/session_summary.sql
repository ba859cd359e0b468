-- Per logged session summary.
SELECT sessionId AS session_id, min(TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS user_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs
FROM activity_log WHERE sessionId IS NOT NULL GROUP BY sessionId
