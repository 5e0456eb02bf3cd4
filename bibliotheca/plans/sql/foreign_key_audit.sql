SELECT 'book_authors' AS child_table, 'book_id' AS child_column, book_id AS missing_id, count(*) AS rows FROM book_authors WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books WHERE id IS NOT NULL) GROUP BY book_id
UNION ALL
SELECT 'book_authors' AS child_table, 'author_id' AS child_column, author_id AS missing_id, count(*) AS rows FROM book_authors WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM authors WHERE id IS NOT NULL) GROUP BY author_id
UNION ALL
SELECT 'editions' AS child_table, 'book_id' AS child_column, book_id AS missing_id, count(*) AS rows FROM editions WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books WHERE id IS NOT NULL) GROUP BY book_id
UNION ALL
SELECT 'copies' AS child_table, 'edition_id' AS child_column, edition_id AS missing_id, count(*) AS rows FROM copies WHERE edition_id IS NOT NULL AND edition_id NOT IN (SELECT id FROM editions WHERE id IS NOT NULL) GROUP BY edition_id
UNION ALL
SELECT 'loans' AS child_table, 'copy_id' AS child_column, copy_id AS missing_id, count(*) AS rows FROM loans WHERE copy_id IS NOT NULL AND copy_id NOT IN (SELECT id FROM copies WHERE id IS NOT NULL) GROUP BY copy_id
UNION ALL
SELECT 'loans' AS child_table, 'user_id' AS child_column, user_id AS missing_id, count(*) AS rows FROM loans WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'loans' AS child_table, 'librarian_id' AS child_column, librarian_id AS missing_id, count(*) AS rows FROM loans WHERE librarian_id IS NOT NULL AND librarian_id NOT IN (SELECT id FROM librarians WHERE id IS NOT NULL) GROUP BY librarian_id
UNION ALL
SELECT 'penalties' AS child_table, 'loan_id' AS child_column, loan_id AS missing_id, count(*) AS rows FROM penalties WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT id FROM loans WHERE id IS NOT NULL) GROUP BY loan_id
