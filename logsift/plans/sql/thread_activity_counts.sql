-- uses: _records
SELECT CASE WHEN strpos(value, '[') > 0 AND strpos(substr(value, strpos(value, '[') + 1), ']') > 0
            THEN substr(value, strpos(value, '[') + 1, strpos(substr(value, strpos(value, '[') + 1), ']') - 1) END AS thread,
       level, COUNT(*) AS message_count
FROM records GROUP BY 1, 2
