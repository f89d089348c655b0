-- uses: _records
SELECT 'minute_level_match_counts' AS report, (SELECT COUNT(*) FROM (SELECT DISTINCT bin_start, level FROM timed_matches)) AS row_count
UNION ALL SELECT 'busiest_intervals', (SELECT COUNT(DISTINCT bin_start) FROM timed_matches)
UNION ALL SELECT 'level_message_counts', (SELECT COUNT(DISTINCT level) FROM records)
UNION ALL SELECT 'longest_match_per_level', (SELECT COUNT(DISTINCT level) FROM records WHERE matched IS NOT NULL)
