SELECT file_name AS name, arg_max(size_bytes, landed_at) AS size, max(landed_at) AS last_modified
FROM review_files GROUP BY file_name
