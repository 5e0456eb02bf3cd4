SELECT count(*) AS rows FROM loans
