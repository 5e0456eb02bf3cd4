SELECT DISTINCT * FROM (
  SELECT 'copies' AS "table", id, status AS value FROM copies WHERE status IS NOT NULL AND status NOT IN ('available', 'loaned', 'damaged')
  UNION ALL SELECT 'users' AS "table", id, status AS value FROM users WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')
  UNION ALL SELECT 'librarians' AS "table", id, status AS value FROM librarians WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')
)
