-- uses: _records
SELECT level, COUNT(*) AS record_count, COUNT(matched) AS matching_count, COUNT(matched) / COUNT(*) AS match_rate
FROM records GROUP BY level
