-- uses: _records
SELECT file_path, line_no, MIN(host) AS host, MIN(value) AS value, MIN(shipped_at) AS first_shipped_at, COUNT(*) AS copies
FROM log_lines GROUP BY file_path, line_no
