-- uses: _records
SELECT host, service, retired_at FROM log_hosts WHERE host NOT IN (SELECT host FROM log_lines WHERE host IS NOT NULL)
