-- uses: _records
SELECT level, MAX(length(matched))::BIGINT AS max_length FROM records WHERE matched IS NOT NULL GROUP BY level
