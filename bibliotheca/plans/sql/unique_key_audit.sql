SELECT 'authors' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM authors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'books' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM books WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'books' AS "table", 'isbn' AS key_columns, CAST(isbn AS VARCHAR) AS value, count(*) AS rows FROM books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1
UNION ALL
SELECT 'book_authors' AS "table", 'book_id,author_id' AS key_columns, CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) AS value, count(*) AS rows FROM book_authors WHERE book_id IS NOT NULL AND author_id IS NOT NULL GROUP BY book_id, author_id HAVING count(*) > 1
UNION ALL
SELECT 'editions' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM editions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'copies' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM copies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'copies' AS "table", 'inventory_code' AS key_columns, CAST(inventory_code AS VARCHAR) AS value, count(*) AS rows FROM copies WHERE inventory_code IS NOT NULL GROUP BY inventory_code HAVING count(*) > 1
UNION ALL
SELECT 'users' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS "table", 'email' AS key_columns, CAST(email AS VARCHAR) AS value, count(*) AS rows FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'librarians' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM librarians WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'librarians' AS "table", 'email' AS key_columns, CAST(email AS VARCHAR) AS value, count(*) AS rows FROM librarians WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'loans' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM loans WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'penalties' AS "table", 'id' AS key_columns, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM penalties WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
