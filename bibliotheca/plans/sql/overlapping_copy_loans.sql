WITH l AS (SELECT DISTINCT id, copy_id, loan_date AS s, returned_at AS e FROM loans
           WHERE returned_at IS NULL OR returned_at >= loan_date)
SELECT a.copy_id, a.id AS loan_a, b.id AS loan_b, greatest(a.s, b.s) AS overlap_start
FROM l a JOIN l b ON a.copy_id = b.copy_id AND a.id < b.id
WHERE (b.e IS NULL OR a.s < b.e) AND (a.e IS NULL OR b.s < a.e)
