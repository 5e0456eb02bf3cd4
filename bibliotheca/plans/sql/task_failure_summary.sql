WITH r AS (SELECT DISTINCT run_id, name, state, scheduled_time, completed_time, error_message FROM task_runs)
SELECT name, CAST(date_trunc('month', scheduled_time) AS DATE) AS month, count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE state NOT IN ('SUCCEEDED', 'FAILED', 'SKIPPED', 'CANCELLED')) AS other,
       arg_max(error_message, (scheduled_time, run_id)) FILTER (WHERE state = 'FAILED') AS last_error
FROM r GROUP BY 1, 2
