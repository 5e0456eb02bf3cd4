SELECT DISTINCT * FROM (
  SELECT 'authors' AS "table", 'name' AS "column", id FROM authors WHERE length(name) > 150
  UNION ALL SELECT 'authors' AS "table", 'place_of_birth' AS "column", id FROM authors WHERE length(place_of_birth) > 150
  UNION ALL SELECT 'authors' AS "table", 'nationality' AS "column", id FROM authors WHERE length(nationality) > 100
  UNION ALL SELECT 'authors' AS "table", 'website' AS "column", id FROM authors WHERE length(website) > 255
  UNION ALL SELECT 'authors' AS "table", 'goodreads_url' AS "column", id FROM authors WHERE length(goodreads_url) > 255
  UNION ALL SELECT 'books' AS "table", 'title' AS "column", id FROM books WHERE length(title) > 255
  UNION ALL SELECT 'books' AS "table", 'isbn' AS "column", id FROM books WHERE length(isbn) > 20
  UNION ALL SELECT 'books' AS "table", 'original_language' AS "column", id FROM books WHERE length(original_language) > 50
  UNION ALL SELECT 'editions' AS "table", 'publisher' AS "column", id FROM editions WHERE length(publisher) > 150
  UNION ALL SELECT 'editions' AS "table", 'language' AS "column", id FROM editions WHERE length(language) > 50
  UNION ALL SELECT 'copies' AS "table", 'inventory_code' AS "column", id FROM copies WHERE length(inventory_code) > 30
  UNION ALL SELECT 'copies' AS "table", 'status' AS "column", id FROM copies WHERE length(status) > 20
  UNION ALL SELECT 'copies' AS "table", 'physical_location' AS "column", id FROM copies WHERE length(physical_location) > 50
  UNION ALL SELECT 'users' AS "table", 'name' AS "column", id FROM users WHERE length(name) > 150
  UNION ALL SELECT 'users' AS "table", 'status' AS "column", id FROM users WHERE length(status) > 20
  UNION ALL SELECT 'users' AS "table", 'email' AS "column", id FROM users WHERE length(email) > 150
  UNION ALL SELECT 'users' AS "table", 'phone' AS "column", id FROM users WHERE length(phone) > 18
  UNION ALL SELECT 'librarians' AS "table", 'name' AS "column", id FROM librarians WHERE length(name) > 150
  UNION ALL SELECT 'librarians' AS "table", 'status' AS "column", id FROM librarians WHERE length(status) > 20
  UNION ALL SELECT 'librarians' AS "table", 'email' AS "column", id FROM librarians WHERE length(email) > 150
  UNION ALL SELECT 'librarians' AS "table", 'role' AS "column", id FROM librarians WHERE length(role) > 50
  UNION ALL SELECT 'penalties' AS "table", 'reason' AS "column", id FROM penalties WHERE length(reason) > 150
  UNION ALL SELECT 'editions', 'replacement_cost', id FROM editions WHERE abs(replacement_cost) > 999999.99
  UNION ALL SELECT 'penalties', 'base_fee', id FROM penalties WHERE abs(base_fee) > 999999.99
  UNION ALL SELECT 'penalties', 'total_fee', id FROM penalties WHERE abs(total_fee) > 999999.99
)
