-- uses: _records
SELECT printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start,
       COUNT(*) FILTER (WHERE level = 'DEBUG') AS debug_count, COUNT(*) FILTER (WHERE level = 'INFO') AS info_count,
       COUNT(*) FILTER (WHERE level = 'WARN') AS warn_count, COUNT(*) FILTER (WHERE level = 'ERROR') AS error_count,
       COUNT(*) AS total_count
FROM timed_matches GROUP BY bin_start
