WITH l AS (SELECT DISTINCT * FROM loans WHERE returned_at IS NULL OR returned_at >= loan_date),
n AS (SELECT copy_id, count(*) AS loans FROM l WHERE loan_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' GROUP BY copy_id),
iv AS (SELECT copy_id, greatest(loan_date, DATE '2026-01-01') AS s,
              least(CASE WHEN returned_at IS NULL THEN DATE '2026-12-31' ELSE returned_at - 1 END, DATE '2026-12-31') AS e
       FROM l),
d AS (SELECT copy_id, count(DISTINCT day) AS days
      FROM (SELECT copy_id, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS day FROM iv WHERE e >= s) GROUP BY copy_id)
SELECT c.id AS copy_id, coalesce(n.loans, 0) AS loans, CAST(coalesce(d.days, 0) AS INTEGER) AS days_on_loan,
       coalesce(d.days, 0) / 365.0 AS utilisation
FROM copies c LEFT JOIN n ON n.copy_id = c.id LEFT JOIN d ON d.copy_id = c.id
