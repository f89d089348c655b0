-- uses: _records
SELECT lower(trim(h.env)) AS env, r.level, COUNT(*) AS message_count
FROM records r LEFT JOIN log_hosts h ON r.host = h.host GROUP BY 1, 2
