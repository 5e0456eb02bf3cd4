WITH l AS (SELECT DISTINCT * FROM loans)
SELECT CAST(date_trunc('month', loan_date) AS DATE) AS month, count(*) AS loans,
       count(*) FILTER (WHERE returned_at > due_date) AS late_returns,
       count(*) FILTER (WHERE returned_at IS NULL) AS still_open,
       count(*) FILTER (WHERE returned_at = due_date) AS on_due_date,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT copy_id) AS distinct_copies
FROM l GROUP BY 1
