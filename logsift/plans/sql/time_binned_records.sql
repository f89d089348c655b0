-- uses: _records
SELECT file_path, line_no, level, second_of_day, second_of_day - second_of_day % 60 AS bin_start,
       printf('%02d:%02d:%02d.000', (second_of_day - second_of_day % 60) // 3600, ((second_of_day - second_of_day % 60) // 60) % 60, (second_of_day - second_of_day % 60) % 60) AS interval_start
FROM records WHERE second_of_day IS NOT NULL
