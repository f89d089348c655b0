-- uses: _records
SELECT COUNT(*) AS message_count,
       printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start
FROM timed_matches WHERE level = 'ERROR' GROUP BY bin_start ORDER BY message_count DESC, bin_start
