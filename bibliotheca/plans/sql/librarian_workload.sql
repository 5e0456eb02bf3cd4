WITH l AS (SELECT DISTINCT * FROM loans),
w AS (SELECT librarian_id, count(*) AS loans, count(*) FILTER (WHERE returned_at > due_date) AS late_returns,
             count(DISTINCT user_id) AS distinct_users FROM l GROUP BY librarian_id)
SELECT w.librarian_id, b.name, w.loans, w.late_returns, w.distinct_users
FROM w LEFT JOIN librarians b ON b.id = w.librarian_id
