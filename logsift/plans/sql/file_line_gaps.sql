-- uses: _records
, f AS (SELECT file_path, COUNT(DISTINCT line_no) AS line_count, MAX(line_no) AS max_line_no FROM log_lines GROUP BY file_path)
SELECT file_path, line_count, max_line_no, max_line_no - line_count AS missing_lines FROM f WHERE max_line_no - line_count > 0
