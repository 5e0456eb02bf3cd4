WITH ba AS (SELECT DISTINCT book_id, author_id FROM book_authors WHERE book_id IN (SELECT id FROM books)),
x AS (SELECT ba.author_id, count(DISTINCT ba.book_id) AS books, count(DISTINCT e.id) AS editions,
             count(DISTINCT c.id) AS copies
      FROM ba LEFT JOIN editions e ON e.book_id = ba.book_id LEFT JOIN copies c ON c.edition_id = e.id
      GROUP BY ba.author_id)
SELECT a.id AS author_id, regexp_replace(a.name, '^\s+|\s+$', '', 'g') AS name, coalesce(x.books, 0) AS books,
       coalesce(x.editions, 0) AS editions, coalesce(x.copies, 0) AS copies
FROM authors a LEFT JOIN x ON x.author_id = a.id
