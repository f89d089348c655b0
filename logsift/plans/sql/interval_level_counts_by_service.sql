-- uses: _records
SELECT h.service, printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start,
       t.level, COUNT(*) AS message_count
FROM timed_matches t LEFT JOIN log_hosts h ON t.host = h.host
GROUP BY h.service, bin_start, t.level
