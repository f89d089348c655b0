-- uses: _records
SELECT level, length(matched)::BIGINT AS match_length, COUNT(*) AS record_count FROM records WHERE matched IS NOT NULL GROUP BY 1, 2
