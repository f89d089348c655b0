-- uses: _records
, c AS (SELECT host, level, COUNT(*) AS message_count FROM records GROUP BY host, level)
SELECT host, level, message_count, message_count / SUM(message_count) OVER (PARTITION BY host) AS share FROM c
