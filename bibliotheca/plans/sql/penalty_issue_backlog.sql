WITH l AS (SELECT DISTINCT * FROM loans WHERE returned_at > due_date),
issued AS (SELECT DISTINCT loan_id FROM penalties WHERE lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'late return')
SELECT CAST(date_trunc('month', returned_at) AS DATE) AS month, count(*) AS late_returns,
       count(*) FILTER (WHERE id NOT IN (SELECT loan_id FROM issued)) AS without_penalty
FROM l GROUP BY 1
