-- Rows, NULLs, blanks and distinct values of every activity column.
SELECT 'artist' AS column_name, count(*) AS rows, count(*) - count(artist) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(artist, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT artist) AS distinct_values FROM activity_log
UNION ALL
SELECT 'auth' AS column_name, count(*) AS rows, count(*) - count(auth) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(auth, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT auth) AS distinct_values FROM activity_log
UNION ALL
SELECT 'firstName' AS column_name, count(*) AS rows, count(*) - count(firstName) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(firstName, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT firstName) AS distinct_values FROM activity_log
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows, count(*) - count(gender) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(gender, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT gender) AS distinct_values FROM activity_log
UNION ALL
SELECT 'itemInSession' AS column_name, count(*) AS rows, count(*) - count(itemInSession) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT itemInSession) AS distinct_values FROM activity_log
UNION ALL
SELECT 'lastName' AS column_name, count(*) AS rows, count(*) - count(lastName) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(lastName, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT lastName) AS distinct_values FROM activity_log
UNION ALL
SELECT 'length' AS column_name, count(*) AS rows, count(*) - count(length) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT length) AS distinct_values FROM activity_log
UNION ALL
SELECT 'level' AS column_name, count(*) AS rows, count(*) - count(level) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(level, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT level) AS distinct_values FROM activity_log
UNION ALL
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(location, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT location) AS distinct_values FROM activity_log
UNION ALL
SELECT 'method' AS column_name, count(*) AS rows, count(*) - count(method) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(method, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT method) AS distinct_values FROM activity_log
UNION ALL
SELECT 'page' AS column_name, count(*) AS rows, count(*) - count(page) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(page, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT page) AS distinct_values FROM activity_log
UNION ALL
SELECT 'registration' AS column_name, count(*) AS rows, count(*) - count(registration) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT registration) AS distinct_values FROM activity_log
UNION ALL
SELECT 'sessionId' AS column_name, count(*) AS rows, count(*) - count(sessionId) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT sessionId) AS distinct_values FROM activity_log
UNION ALL
SELECT 'song' AS column_name, count(*) AS rows, count(*) - count(song) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(song, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT song) AS distinct_values FROM activity_log
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT status) AS distinct_values FROM activity_log
UNION ALL
SELECT 'ts' AS column_name, count(*) AS rows, count(*) - count(ts) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT ts) AS distinct_values FROM activity_log
UNION ALL
SELECT 'userAgent' AS column_name, count(*) AS rows, count(*) - count(userAgent) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(userAgent, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT userAgent) AS distinct_values FROM activity_log
UNION ALL
SELECT 'userId' AS column_name, count(*) AS rows, count(*) - count(userId) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(userId, '^[\s\p{Z}]*$')) AS BIGINT) AS blanks, count(DISTINCT userId) AS distinct_values FROM activity_log
