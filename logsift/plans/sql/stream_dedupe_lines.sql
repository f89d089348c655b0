SELECT file_path, line_no, MIN(host) AS host, MIN(value) AS value, MIN(shipped_at) AS shipped_at
FROM log_lines GROUP BY file_path, line_no
