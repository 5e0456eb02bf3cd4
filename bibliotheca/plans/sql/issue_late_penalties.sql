WITH l AS (SELECT DISTINCT * FROM loans),
late AS (SELECT id AS loan_id FROM l WHERE returned_at > due_date
         AND id NOT IN (SELECT loan_id FROM penalties WHERE lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'late return'))
SELECT (SELECT coalesce(max(id), 0) FROM penalties) + row_number() OVER (ORDER BY loan_id) AS id, loan_id,
       'late return' AS reason, DATE '2026-12-31' AS issued_at, CAST(5.00 AS DECIMAL(8,2)) AS base_fee,
       CAST(NULL AS DECIMAL(8,2)) AS total_fee, false AS paid, CAST(NULL AS DATE) AS paid_at
FROM late
