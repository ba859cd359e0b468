-- Upgrade page visitors and conversions by month of first visit.
WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, ts, page FROM activity_log WHERE ts IS NOT NULL),
u AS (SELECT uid, min(ts) FILTER (WHERE page = 'Upgrade') AS fv, max(ts) FILTER (WHERE page = 'Submit Upgrade') AS ls
      FROM r WHERE uid IS NOT NULL GROUP BY uid)
SELECT strftime(make_timestamp(fv * 1000), '%Y-%m') AS month, count(*) AS visitors,
       count(*) FILTER (WHERE ls >= fv) AS converted, (count(*) FILTER (WHERE ls >= fv)) / count(*) AS conversion_rate
FROM u WHERE fv IS NOT NULL GROUP BY 1
