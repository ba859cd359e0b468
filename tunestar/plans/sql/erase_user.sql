-- The activity log without listener 77.
SELECT * FROM activity_log WHERE userId IS NULL OR NOT regexp_matches(userId, '^77(\.0+)?$')
