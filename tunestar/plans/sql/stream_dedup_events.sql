-- One row per distinct event.
SELECT DISTINCT * FROM activity_log
