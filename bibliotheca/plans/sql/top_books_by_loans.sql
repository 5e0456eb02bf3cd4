WITH l AS (SELECT DISTINCT * FROM loans),
b AS (SELECT bk.id AS book_id, bk.title, count(*) AS loans
      FROM l JOIN copies c ON c.id = l.copy_id JOIN editions e ON e.id = c.edition_id JOIN books bk ON bk.id = e.book_id
      GROUP BY bk.id, bk.title)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, book_id ASC) AS INTEGER) AS rank, book_id, title, loans
FROM b ORDER BY loans DESC, book_id ASC LIMIT 20
