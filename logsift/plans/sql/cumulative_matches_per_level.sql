-- uses: _records
, c AS (SELECT level, bin_start, COUNT(*) AS message_count FROM timed_matches GROUP BY 1, 2)
SELECT level, printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start,
       message_count, SUM(message_count) OVER (PARTITION BY level ORDER BY bin_start)::BIGINT AS running_total
FROM c
