SELECT f.file_path, f.client_id, status,
       count(*) FILTER (WHERE is_good) AS n_good, count(*) FILTER (WHERE NOT is_good) AS n_bad
FROM checked_files f LEFT JOIN file_records r ON f.file_path = r.file_path
GROUP BY ALL
