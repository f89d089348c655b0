-- uses: _records
SELECT host, COUNT(*) AS line_count FROM log_lines
WHERE host IS NOT NULL AND host NOT IN (SELECT host FROM log_hosts) GROUP BY host
