WITH r AS (SELECT DISTINCT run_id, name, state, scheduled_time, completed_time, error_message FROM task_runs
           WHERE name IN ('TASK_INGEST_REVIEWS_S00', 'TASK_FLATTEN_REVIEWS_S00'))
SELECT CAST(row_number() OVER (ORDER BY scheduled_time DESC, name ASC, run_id DESC) AS INTEGER) AS rank,
       name, state, scheduled_time, completed_time, error_message
FROM r ORDER BY scheduled_time DESC, name ASC, run_id DESC LIMIT 20
