-- Adverts and the same listener's upgrades within a day after them.
WITH moments AS (
  SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, page, ts
  FROM activity_log WHERE ts IS NOT NULL AND page IN ('Roll Advert', 'Submit Upgrade'))
SELECT a.uid AS user_id, make_timestamp(a.ts * 1000) AS advert_at, make_timestamp(u.ts * 1000) AS upgraded_at
FROM moments a JOIN moments u ON a.uid = u.uid AND a.page = 'Roll Advert' AND u.page = 'Submit Upgrade'
 AND u.ts > a.ts AND u.ts - a.ts <= 86400000
