WITH l AS (SELECT DISTINCT * FROM loans)
SELECT id AS loan_id, user_id, due_date, returned_at, CAST(date_diff('day', due_date, returned_at) AS INTEGER) AS days_late
FROM l WHERE returned_at > due_date AND returned_at < DATE '2026-10-01'
  AND NOT EXISTS (SELECT 1 FROM penalties p WHERE p.loan_id = l.id)
