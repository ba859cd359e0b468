-- Groups of activity rows equal in every field.
SELECT sessionId, itemInSession, ts, userId, page, copies FROM (
  SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId, count(*) AS copies
  FROM activity_log GROUP BY ALL HAVING count(*) >= 2)
