-- uses: _records
SELECT l.host, COUNT(*) AS line_count, MIN(l.shipped_at) AS first_after, MAX(l.shipped_at) AS last_after
FROM log_lines l JOIN log_hosts h ON l.host = h.host
WHERE h.retired_at IS NOT NULL AND l.shipped_at IS NOT NULL AND l.shipped_at > h.retired_at GROUP BY l.host
