WITH l AS (SELECT DISTINCT * FROM loans WHERE returned_at IS NULL AND due_date < DATE '2026-12-31'),
c AS (SELECT l.user_id, e.replacement_cost FROM l LEFT JOIN copies c ON c.id = l.copy_id LEFT JOIN editions e ON e.id = c.edition_id)
SELECT user_id, count(*) AS overdue_loans, count(replacement_cost) AS priced_loans,
       CAST(coalesce(sum(replacement_cost), 0) AS DECIMAL(28,2)) AS replacement_total
FROM c GROUP BY user_id
