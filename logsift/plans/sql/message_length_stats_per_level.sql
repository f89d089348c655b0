-- uses: _records
SELECT level, COUNT(*) AS record_count, MIN(length(message))::BIGINT AS min_length, MAX(length(message))::BIGINT AS max_length,
       AVG(length(message)) AS mean_length
FROM records GROUP BY level
