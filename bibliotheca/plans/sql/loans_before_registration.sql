WITH l AS (SELECT DISTINCT * FROM loans)
SELECT l.id AS loan_id, l.user_id, l.loan_date, u.registered_at,
       CAST(date_diff('day', l.loan_date, u.registered_at) AS INTEGER) AS days_before
FROM l JOIN users u ON u.id = l.user_id WHERE l.loan_date < u.registered_at
