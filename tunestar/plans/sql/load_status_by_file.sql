-- Load state of every log file named by the lines or the load history.
WITH h AS (SELECT DISTINCT * FROM load_history),
hf AS (SELECT file, count(DISTINCT run_id) AS attempts, arg_max(status, (started_at, run_id)) AS last_status,
              bool_or(status = 'committed') AS committed FROM h GROUP BY file),
lf AS (SELECT file, count(*) AS lines FROM log_lines GROUP BY file)
SELECT coalesce(lf.file, hf.file) AS file, coalesce(hf.attempts, 0) AS attempts, hf.last_status,
       coalesce(hf.committed, false) AS committed, coalesce(lf.lines, 0) AS lines, hf.file IS NOT NULL AS in_history
FROM lf FULL JOIN hf ON lf.file = hf.file
