-- uses: _records
SELECT level, COUNT(DISTINCT matched) AS distinct_matches FROM records WHERE matched IS NOT NULL GROUP BY level
