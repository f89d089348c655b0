-- uses: _records
, c AS (SELECT level, bin_start, COUNT(*) AS message_count FROM timed_matches GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY level ORDER BY message_count DESC, bin_start) AS rn FROM c)
SELECT level, printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start, message_count
FROM r WHERE rn = 1
