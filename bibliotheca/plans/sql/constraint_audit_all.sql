SELECT "table", rule, key, count(*) AS rows FROM (
  SELECT 'authors' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM authors WHERE id IS NULL
  UNION ALL SELECT 'authors' AS "table", 'not_null:name' AS rule, CAST(id AS VARCHAR) AS key FROM authors WHERE name IS NULL
  UNION ALL SELECT 'books' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM books WHERE id IS NULL
  UNION ALL SELECT 'books' AS "table", 'not_null:title' AS rule, CAST(id AS VARCHAR) AS key FROM books WHERE title IS NULL
  UNION ALL SELECT 'book_authors' AS "table", 'not_null:book_id' AS rule, CAST(CAST(NULL AS BIGINT) AS VARCHAR) AS key FROM book_authors WHERE book_id IS NULL
  UNION ALL SELECT 'book_authors' AS "table", 'not_null:author_id' AS rule, CAST(CAST(NULL AS BIGINT) AS VARCHAR) AS key FROM book_authors WHERE author_id IS NULL
  UNION ALL SELECT 'editions' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM editions WHERE id IS NULL
  UNION ALL SELECT 'editions' AS "table", 'not_null:book_id' AS rule, CAST(id AS VARCHAR) AS key FROM editions WHERE book_id IS NULL
  UNION ALL SELECT 'editions' AS "table", 'not_null:publisher' AS rule, CAST(id AS VARCHAR) AS key FROM editions WHERE publisher IS NULL
  UNION ALL SELECT 'editions' AS "table", 'not_null:release_year' AS rule, CAST(id AS VARCHAR) AS key FROM editions WHERE release_year IS NULL
  UNION ALL SELECT 'editions' AS "table", 'not_null:language' AS rule, CAST(id AS VARCHAR) AS key FROM editions WHERE language IS NULL
  UNION ALL SELECT 'editions' AS "table", 'not_null:replacement_cost' AS rule, CAST(id AS VARCHAR) AS key FROM editions WHERE replacement_cost IS NULL
  UNION ALL SELECT 'copies' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM copies WHERE id IS NULL
  UNION ALL SELECT 'copies' AS "table", 'not_null:edition_id' AS rule, CAST(id AS VARCHAR) AS key FROM copies WHERE edition_id IS NULL
  UNION ALL SELECT 'copies' AS "table", 'not_null:inventory_code' AS rule, CAST(id AS VARCHAR) AS key FROM copies WHERE inventory_code IS NULL
  UNION ALL SELECT 'copies' AS "table", 'not_null:status' AS rule, CAST(id AS VARCHAR) AS key FROM copies WHERE status IS NULL
  UNION ALL SELECT 'copies' AS "table", 'not_null:acquired_at' AS rule, CAST(id AS VARCHAR) AS key FROM copies WHERE acquired_at IS NULL
  UNION ALL SELECT 'users' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM users WHERE id IS NULL
  UNION ALL SELECT 'users' AS "table", 'not_null:name' AS rule, CAST(id AS VARCHAR) AS key FROM users WHERE name IS NULL
  UNION ALL SELECT 'users' AS "table", 'not_null:registered_at' AS rule, CAST(id AS VARCHAR) AS key FROM users WHERE registered_at IS NULL
  UNION ALL SELECT 'users' AS "table", 'not_null:status' AS rule, CAST(id AS VARCHAR) AS key FROM users WHERE status IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM librarians WHERE id IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'not_null:name' AS rule, CAST(id AS VARCHAR) AS key FROM librarians WHERE name IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'not_null:hired_at' AS rule, CAST(id AS VARCHAR) AS key FROM librarians WHERE hired_at IS NULL
  UNION ALL SELECT 'librarians' AS "table", 'not_null:status' AS rule, CAST(id AS VARCHAR) AS key FROM librarians WHERE status IS NULL
  UNION ALL SELECT 'loans' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM loans WHERE id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'not_null:copy_id' AS rule, CAST(id AS VARCHAR) AS key FROM loans WHERE copy_id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'not_null:user_id' AS rule, CAST(id AS VARCHAR) AS key FROM loans WHERE user_id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'not_null:librarian_id' AS rule, CAST(id AS VARCHAR) AS key FROM loans WHERE librarian_id IS NULL
  UNION ALL SELECT 'loans' AS "table", 'not_null:loan_date' AS rule, CAST(id AS VARCHAR) AS key FROM loans WHERE loan_date IS NULL
  UNION ALL SELECT 'loans' AS "table", 'not_null:due_date' AS rule, CAST(id AS VARCHAR) AS key FROM loans WHERE due_date IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'not_null:id' AS rule, CAST(id AS VARCHAR) AS key FROM penalties WHERE id IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'not_null:loan_id' AS rule, CAST(id AS VARCHAR) AS key FROM penalties WHERE loan_id IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'not_null:reason' AS rule, CAST(id AS VARCHAR) AS key FROM penalties WHERE reason IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'not_null:issued_at' AS rule, CAST(id AS VARCHAR) AS key FROM penalties WHERE issued_at IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'not_null:base_fee' AS rule, CAST(id AS VARCHAR) AS key FROM penalties WHERE base_fee IS NULL
  UNION ALL SELECT 'penalties' AS "table", 'not_null:paid' AS rule, CAST(id AS VARCHAR) AS key FROM penalties WHERE paid IS NULL
  UNION ALL SELECT 'copies', 'domain:status', CAST(id AS VARCHAR) FROM copies WHERE status IS NOT NULL AND status NOT IN ('available', 'loaned', 'damaged')
  UNION ALL SELECT 'users', 'domain:status', CAST(id AS VARCHAR) FROM users WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')
  UNION ALL SELECT 'librarians', 'domain:status', CAST(id AS VARCHAR) FROM librarians WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')
  UNION ALL SELECT 'loans', 'check:due_after_loan', CAST(id AS VARCHAR) FROM loans WHERE NOT (due_date >= loan_date)
  UNION ALL SELECT 'penalties', 'check:paid_has_fee', CAST(id AS VARCHAR) FROM penalties WHERE NOT (paid = false OR (paid_at IS NOT NULL AND total_fee IS NOT NULL))
  UNION ALL SELECT 'authors', 'width:name', CAST(id AS VARCHAR) FROM authors WHERE length(name) > 150
  UNION ALL SELECT 'authors', 'width:place_of_birth', CAST(id AS VARCHAR) FROM authors WHERE length(place_of_birth) > 150
  UNION ALL SELECT 'authors', 'width:nationality', CAST(id AS VARCHAR) FROM authors WHERE length(nationality) > 100
  UNION ALL SELECT 'authors', 'width:website', CAST(id AS VARCHAR) FROM authors WHERE length(website) > 255
  UNION ALL SELECT 'authors', 'width:goodreads_url', CAST(id AS VARCHAR) FROM authors WHERE length(goodreads_url) > 255
  UNION ALL SELECT 'books', 'width:title', CAST(id AS VARCHAR) FROM books WHERE length(title) > 255
  UNION ALL SELECT 'books', 'width:isbn', CAST(id AS VARCHAR) FROM books WHERE length(isbn) > 20
  UNION ALL SELECT 'books', 'width:original_language', CAST(id AS VARCHAR) FROM books WHERE length(original_language) > 50
  UNION ALL SELECT 'editions', 'width:publisher', CAST(id AS VARCHAR) FROM editions WHERE length(publisher) > 150
  UNION ALL SELECT 'editions', 'width:language', CAST(id AS VARCHAR) FROM editions WHERE length(language) > 50
  UNION ALL SELECT 'copies', 'width:inventory_code', CAST(id AS VARCHAR) FROM copies WHERE length(inventory_code) > 30
  UNION ALL SELECT 'copies', 'width:status', CAST(id AS VARCHAR) FROM copies WHERE length(status) > 20
  UNION ALL SELECT 'copies', 'width:physical_location', CAST(id AS VARCHAR) FROM copies WHERE length(physical_location) > 50
  UNION ALL SELECT 'users', 'width:name', CAST(id AS VARCHAR) FROM users WHERE length(name) > 150
  UNION ALL SELECT 'users', 'width:status', CAST(id AS VARCHAR) FROM users WHERE length(status) > 20
  UNION ALL SELECT 'users', 'width:email', CAST(id AS VARCHAR) FROM users WHERE length(email) > 150
  UNION ALL SELECT 'users', 'width:phone', CAST(id AS VARCHAR) FROM users WHERE length(phone) > 18
  UNION ALL SELECT 'librarians', 'width:name', CAST(id AS VARCHAR) FROM librarians WHERE length(name) > 150
  UNION ALL SELECT 'librarians', 'width:status', CAST(id AS VARCHAR) FROM librarians WHERE length(status) > 20
  UNION ALL SELECT 'librarians', 'width:email', CAST(id AS VARCHAR) FROM librarians WHERE length(email) > 150
  UNION ALL SELECT 'librarians', 'width:role', CAST(id AS VARCHAR) FROM librarians WHERE length(role) > 50
  UNION ALL SELECT 'penalties', 'width:reason', CAST(id AS VARCHAR) FROM penalties WHERE length(reason) > 150
  UNION ALL SELECT 'editions', 'width:replacement_cost', CAST(id AS VARCHAR) FROM editions WHERE abs(replacement_cost) > 999999.99
  UNION ALL SELECT 'penalties', 'width:base_fee', CAST(id AS VARCHAR) FROM penalties WHERE abs(base_fee) > 999999.99
  UNION ALL SELECT 'penalties', 'width:total_fee', CAST(id AS VARCHAR) FROM penalties WHERE abs(total_fee) > 999999.99
) GROUP BY 1, 2, 3
UNION ALL
SELECT 'authors', 'unique:id', CAST(id AS VARCHAR), count(*) FROM authors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'books', 'unique:id', CAST(id AS VARCHAR), count(*) FROM books WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'books', 'unique:isbn', CAST(isbn AS VARCHAR), count(*) FROM books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1
UNION ALL
SELECT 'book_authors', 'unique:book_id,author_id', CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR), count(*) FROM book_authors WHERE book_id IS NOT NULL AND author_id IS NOT NULL GROUP BY book_id, author_id HAVING count(*) > 1
UNION ALL
SELECT 'editions', 'unique:id', CAST(id AS VARCHAR), count(*) FROM editions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'copies', 'unique:id', CAST(id AS VARCHAR), count(*) FROM copies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'copies', 'unique:inventory_code', CAST(inventory_code AS VARCHAR), count(*) FROM copies WHERE inventory_code IS NOT NULL GROUP BY inventory_code HAVING count(*) > 1
UNION ALL
SELECT 'users', 'unique:id', CAST(id AS VARCHAR), count(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users', 'unique:email', CAST(email AS VARCHAR), count(*) FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'librarians', 'unique:id', CAST(id AS VARCHAR), count(*) FROM librarians WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'librarians', 'unique:email', CAST(email AS VARCHAR), count(*) FROM librarians WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'loans', 'unique:id', CAST(id AS VARCHAR), count(*) FROM loans WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'penalties', 'unique:id', CAST(id AS VARCHAR), count(*) FROM penalties WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'book_authors', 'foreign_key:book_id', CAST(book_id AS VARCHAR), count(*) FROM book_authors WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books WHERE id IS NOT NULL) GROUP BY book_id
UNION ALL
SELECT 'book_authors', 'foreign_key:author_id', CAST(author_id AS VARCHAR), count(*) FROM book_authors WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM authors WHERE id IS NOT NULL) GROUP BY author_id
UNION ALL
SELECT 'editions', 'foreign_key:book_id', CAST(book_id AS VARCHAR), count(*) FROM editions WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books WHERE id IS NOT NULL) GROUP BY book_id
UNION ALL
SELECT 'copies', 'foreign_key:edition_id', CAST(edition_id AS VARCHAR), count(*) FROM copies WHERE edition_id IS NOT NULL AND edition_id NOT IN (SELECT id FROM editions WHERE id IS NOT NULL) GROUP BY edition_id
UNION ALL
SELECT 'loans', 'foreign_key:copy_id', CAST(copy_id AS VARCHAR), count(*) FROM loans WHERE copy_id IS NOT NULL AND copy_id NOT IN (SELECT id FROM copies WHERE id IS NOT NULL) GROUP BY copy_id
UNION ALL
SELECT 'loans', 'foreign_key:user_id', CAST(user_id AS VARCHAR), count(*) FROM loans WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'loans', 'foreign_key:librarian_id', CAST(librarian_id AS VARCHAR), count(*) FROM loans WHERE librarian_id IS NOT NULL AND librarian_id NOT IN (SELECT id FROM librarians WHERE id IS NOT NULL) GROUP BY librarian_id
UNION ALL
SELECT 'penalties', 'foreign_key:loan_id', CAST(loan_id AS VARCHAR), count(*) FROM penalties WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT id FROM loans WHERE id IS NOT NULL) GROUP BY loan_id
