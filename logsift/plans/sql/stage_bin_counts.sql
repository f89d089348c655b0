-- uses: _records
SELECT bin_start // 60 AS bin, COUNT(*) AS message_count FROM timed_matches GROUP BY bin_start
