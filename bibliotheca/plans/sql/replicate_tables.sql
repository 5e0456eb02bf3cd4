SELECT 'authors' AS "table", count(*) AS rows, 'loaded' AS status FROM authors
UNION ALL SELECT 'books', count(*), 'loaded' FROM books
UNION ALL SELECT 'book_authors', count(*), 'loaded' FROM book_authors
UNION ALL SELECT 'editions', count(*), 'loaded' FROM editions
UNION ALL SELECT 'copies', count(*), 'loaded' FROM copies
UNION ALL SELECT 'users', count(*), 'loaded' FROM users
UNION ALL SELECT 'librarians', count(*), 'loaded' FROM librarians
UNION ALL SELECT 'loans', count(*), 'loaded' FROM loans
UNION ALL SELECT 'penalties', count(*), 'loaded' FROM penalties
