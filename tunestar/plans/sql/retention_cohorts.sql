-- Weekly retention cohorts (weeks start on Monday).
WITH w AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS INTEGER) AS uid, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM activity_log WHERE ts IS NOT NULL),
u AS (SELECT * FROM w WHERE uid IS NOT NULL),
c AS (SELECT uid, min(week) AS cohort_week FROM u GROUP BY uid),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((u.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(*) AS active_users
FROM u JOIN c USING (uid) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
