-- uses: _records
SELECT level, COUNT(*) AS message_count FROM records GROUP BY level
