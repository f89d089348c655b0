-- uses: _records
, grid AS (SELECT b.range AS bin_start, l.level FROM range(0, 86400, 60) b, (VALUES ('DEBUG'), ('ERROR'), ('INFO'), ('WARN')) l(level)),
counts AS (SELECT bin_start, level, COUNT(*) AS n FROM timed_matches GROUP BY 1, 2)
SELECT printf('%02d:%02d:%02d.000', g.bin_start // 3600, (g.bin_start // 60) % 60, g.bin_start % 60) AS interval_start,
       g.level, COALESCE(c.n, 0) AS message_count
FROM grid g LEFT JOIN counts c ON g.bin_start = c.bin_start AND g.level = c.level
