-- uses: _records
SELECT level, strlen(MAX(matched))::BIGINT AS match_bytes FROM records WHERE matched IS NOT NULL GROUP BY level
