WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT *, lag(returned_at) OVER (PARTITION BY user_id, copy_id ORDER BY loan_date, id) AS prev_ret FROM l),
f AS (SELECT *, CASE WHEN prev_ret IS NOT NULL AND date_diff('day', prev_ret, loan_date) BETWEEN 0 AND 1 THEN 0 ELSE 1 END AS brk FROM m),
c AS (SELECT *, sum(brk) OVER (PARTITION BY user_id, copy_id ORDER BY loan_date, id ROWS UNBOUNDED PRECEDING) AS chain FROM f)
SELECT user_id, copy_id, arg_min(id, (loan_date, id)) AS first_loan_id, count(*) AS loans,
       min(loan_date) AS start_date, arg_max(returned_at, (loan_date, id)) AS end_date
FROM c GROUP BY user_id, copy_id, chain HAVING count(*) >= 2
