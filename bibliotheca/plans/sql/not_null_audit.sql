SELECT DISTINCT * FROM (
  SELECT 'authors' AS "table", 'id' AS "column", id AS id FROM authors WHERE id IS NULL
  UNION ALL SELECT 'authors' AS "table", 'name' AS "column", id AS id FROM authors WHERE name IS NULL
  UNION ALL SELECT 'books' AS "table", 'id' AS "column", id AS id FROM books WHERE id IS NULL
  UNION ALL SELECT 'books' AS "table", 'title' AS "column", id AS id FROM books WHERE title IS NULL
  UNION ALL SELECT 'book_authors' AS "table", 'book_id' AS "column", CAST(NULL AS BIGINT) AS id FROM book_authors WHERE book_id IS NULL
  UNION ALL SELECT 'book_authors' AS "table", 'author_id' AS "column", CAST(NULL AS BIGINT) AS id FROM book_authors WHERE author_id IS NULL
  UNION ALL SELECT 'editions' AS "table", 'id' AS "column", id AS id FROM editions WHERE id IS NULL
  UNION ALL SELECT 'editions' AS "table", 'book_id' AS "column", id AS id FROM editions WHERE book_id IS NULL
  UNION ALL SELECT 'editions' AS "table", 'publisher' AS "column", id AS id FROM editions WHERE publisher IS NULL
  UNION ALL SELECT 'editions' AS "table", 'release_year' AS "column", id AS id FROM editions WHERE release_year IS NULL
  UNION ALL SELECT 'editions' AS "table", 'language' AS "column", id AS id FROM editions WHERE language IS NULL
  UNION ALL SELECT 'editions' AS "table", 'replacement_cost' AS "column", id AS id FROM editions WHERE replacement_cost IS NULL
  UNION ALL SELECT 'copies' AS "table", 'id' AS "column", id AS id FROM copies WHERE id IS NULL
  UNION ALL SELECT 'copies' AS "table", 'edition_id' AS "column", id AS id FROM copies WHERE edition_id IS NULL
  UNION ALL SELECT 'copies' AS "table", 'inventory_code' AS "column", id AS id FROM copies WHERE inventory_code IS NULL
  UNION ALL SELECT 'copies' AS "table", 'status' AS "column", id AS id FROM copies WHERE status IS NULL
  UNION ALL SELECT 'copies' AS "table", 'acquired_at' AS "column", id AS id FROM copies WHERE acquired_at IS NULL
  UNION ALL SELECT 'users' AS "table", 'id' AS "column", id AS id FROM users WHERE id IS NULL
  UNION ALL SELECT 'users' AS "table", 'name' AS "column", id AS id FROM users WHERE name IS NULL
  UNION ALL SELECT 'users' AS "table", 'registered_at' AS "column", id AS id FROM users WHERE registered_at IS NULL
  UNION ALL SELECT 'users' AS "table", 'status' AS "column", id AS id FROM users WHERE status IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'id' AS "column", id AS id FROM librarians WHERE id IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'name' AS "column", id AS id FROM librarians WHERE name IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'hired_at' AS "column", id AS id FROM librarians WHERE hired_at IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'status' AS "column", id AS id FROM librarians WHERE status IS NULL
  UNION ALL SELECT 'loans' AS "table", 'id' AS "column", id AS id FROM loans WHERE id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'copy_id' AS "column", id AS id FROM loans WHERE copy_id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'user_id' AS "column", id AS id FROM loans WHERE user_id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'librarian_id' AS "column", id AS id FROM loans WHERE librarian_id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'loan_date' AS "column", id AS id FROM loans WHERE loan_date IS NULL
  UNION ALL SELECT 'loans' AS "table", 'due_date' AS "column", id AS id FROM loans WHERE due_date IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'id' AS "column", id AS id FROM penalties WHERE id IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'loan_id' AS "column", id AS id FROM penalties WHERE loan_id IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'reason' AS "column", id AS id FROM penalties WHERE reason IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'issued_at' AS "column", id AS id FROM penalties WHERE issued_at IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'base_fee' AS "column", id AS id FROM penalties WHERE base_fee IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'paid' AS "column", id AS id FROM penalties WHERE paid IS NULL
)
