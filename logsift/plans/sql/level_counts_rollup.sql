-- uses: _records
SELECT h.service, r.host, r.level, CAST(GROUPING(h.service) + GROUPING(r.host) + GROUPING(r.level) AS INTEGER) AS grouping_depth,
       COUNT(*) AS message_count
FROM records r LEFT JOIN log_hosts h ON r.host = h.host
GROUP BY ROLLUP (h.service, r.host, r.level)
