WITH names AS (SELECT ba.book_id, list_sort(list(DISTINCT regexp_replace(a.name, '^\s+|\s+$', '', 'g'))) AS authors
               FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba JOIN authors a ON a.id = ba.author_id
               GROUP BY ba.book_id),
ed AS (SELECT e.book_id, count(DISTINCT e.id) AS editions,
              list_sort(list(DISTINCT e.language) FILTER (WHERE e.language IS NOT NULL)) AS languages,
              count(c.id) AS copies, count(c.id) FILTER (WHERE c.status = 'available') AS available_copies
       FROM editions e LEFT JOIN copies c ON c.edition_id = e.id GROUP BY e.book_id)
SELECT b.id AS book_id, b.title, b.isbn, coalesce(n.authors, []::VARCHAR[]) AS authors,
       coalesce(ed.editions, 0) AS editions, coalesce(ed.languages, []::VARCHAR[]) AS languages,
       coalesce(ed.copies, 0) AS copies, coalesce(ed.available_copies, 0) AS available_copies
FROM books b LEFT JOIN names n ON n.book_id = b.id LEFT JOIN ed ON ed.book_id = b.id
