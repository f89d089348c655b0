-- uses: _records
SELECT CAST(second_of_day // 3600 AS INTEGER) AS hour, level, COUNT(*) AS message_count
FROM records WHERE second_of_day IS NOT NULL GROUP BY 1, 2
