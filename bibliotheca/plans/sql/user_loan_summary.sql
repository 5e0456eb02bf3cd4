WITH l AS (SELECT DISTINCT * FROM loans)
SELECT user_id, count(*) AS loans, count(returned_at) AS returned,
       count(*) FILTER (WHERE returned_at > due_date) AS late_returns,
       count(*) FILTER (WHERE returned_at IS NULL) AS open_loans,
       min(loan_date) AS first_loan, max(loan_date) AS last_loan
FROM l GROUP BY user_id
