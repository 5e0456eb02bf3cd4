SELECT DISTINCT * FROM (
  SELECT 'loans' AS "table", 'due_after_loan' AS rule, id FROM loans WHERE NOT (due_date >= loan_date)
  UNION ALL SELECT 'penalties', 'paid_has_fee', id FROM penalties
            WHERE NOT (paid = false OR (paid_at IS NOT NULL AND total_fee IS NOT NULL))
)
