-- uses: _records
SELECT host, COUNT(*) AS row_count, COUNT(DISTINCT (file_path, line_no)) AS distinct_lines,
       COUNT(*) - COUNT(DISTINCT (file_path, line_no)) AS extra_rows
FROM log_lines GROUP BY host
