-- uses: _records
SELECT printf('%02d:%02d:%02d.000', bin_start // 3600, (bin_start // 60) % 60, bin_start % 60) AS interval_start, level,
       COUNT(*) FILTER (WHERE host = 'checkout-edge-01') AS hot_count,
       COUNT(*) FILTER (WHERE host IS DISTINCT FROM 'checkout-edge-01') AS other_count, COUNT(*) AS total_count
FROM timed_matches GROUP BY bin_start, level
