WITH o AS (SELECT copy_id, count(DISTINCT id) AS n FROM loans WHERE returned_at IS NULL GROUP BY copy_id)
SELECT c.id AS copy_id, c.status, coalesce(o.n, 0) AS open_loans
FROM copies c LEFT JOIN o ON o.copy_id = c.id
WHERE (c.status IS NOT DISTINCT FROM 'loaned' AND coalesce(o.n, 0) = 0)
   OR (c.status IS DISTINCT FROM 'loaned' AND coalesce(o.n, 0) > 0)
