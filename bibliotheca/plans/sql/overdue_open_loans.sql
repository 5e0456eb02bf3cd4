WITH l AS (SELECT DISTINCT * FROM loans)
SELECT id AS loan_id, copy_id, user_id, due_date, CAST(date_diff('day', due_date, DATE '2026-12-31') AS INTEGER) AS days_overdue
FROM l WHERE returned_at IS NULL AND due_date < DATE '2026-12-31'
