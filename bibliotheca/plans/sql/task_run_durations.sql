WITH r AS (SELECT DISTINCT run_id, name, state, scheduled_time, completed_time, error_message FROM task_runs),
d AS (SELECT name, date_diff('second', scheduled_time, completed_time) AS s FROM r WHERE completed_time IS NOT NULL)
SELECT name, count(*) AS completed_runs, min(s) AS min_seconds, max(s) AS max_seconds, avg(s) AS avg_seconds
FROM d GROUP BY name
