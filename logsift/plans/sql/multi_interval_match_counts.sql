-- uses: _records
, m AS (SELECT r.level, r.second_of_day, i.interval_s FROM records r, (VALUES (10), (60), (300), (3600)) i(interval_s)
        WHERE r.matched IS NOT NULL AND r.second_of_day IS NOT NULL),
b AS (SELECT interval_s, second_of_day - second_of_day % interval_s AS bin_start, level FROM m)
SELECT CAST(interval_s AS INTEGER) AS interval_s,
       printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start,
       level, COUNT(*) AS message_count
FROM b GROUP BY interval_s, bin_start, level
