-- uses: _records
, c AS (SELECT bin_start, COUNT(*) AS message_count FROM timed_matches GROUP BY 1)
SELECT printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start,
       message_count, LAG(message_count) OVER (ORDER BY bin_start) AS previous_count,
       message_count - LAG(message_count) OVER (ORDER BY bin_start) AS delta
FROM c
