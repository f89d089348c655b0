-- uses: _records
, latest AS (SELECT * FROM records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY file_path, line_no ORDER BY shipped_at DESC NULLS LAST, host DESC NULLS LAST,
                             clock DESC, level DESC, message DESC) = 1)
SELECT day, host, level, COUNT(*) AS message_count FROM latest GROUP BY day, host, level
