-- Plays and listeners per platform read from the user agent.
SELECT CASE WHEN userAgent IS NULL OR regexp_matches(userAgent, '^\s*$') THEN 'unknown'
            WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') THEN 'ios'
            WHEN contains(userAgent, 'Android') THEN 'android'
            WHEN contains(userAgent, 'Macintosh') THEN 'mac'
            WHEN contains(userAgent, 'Windows') THEN 'windows'
            WHEN contains(userAgent, 'Linux') THEN 'linux' ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER)) AS listeners
FROM activity_log WHERE page = 'NextSong' GROUP BY 1
