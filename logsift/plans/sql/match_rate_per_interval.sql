-- uses: _records
SELECT printf('%02d:%02d:%02d.000', (second_of_day - second_of_day % 60) // 3600, ((second_of_day - second_of_day % 60) // 60) % 60, 0) AS interval_start,
       COUNT(*) AS record_count, COUNT(matched) AS matching_count, COUNT(matched) / COUNT(*) AS match_rate
FROM records WHERE second_of_day IS NOT NULL GROUP BY second_of_day - second_of_day % 60
