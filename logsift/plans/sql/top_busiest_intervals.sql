-- uses: _records
, c AS (SELECT bin_start, COUNT(*) AS message_count FROM timed_matches GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY message_count DESC, bin_start) AS INTEGER) AS rank,
       printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start, message_count
FROM c ORDER BY message_count DESC, bin_start LIMIT 10
