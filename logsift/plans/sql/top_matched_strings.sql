-- uses: _records
, c AS (SELECT matched, COUNT(*) AS occurrences FROM records WHERE matched IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurrences DESC, matched) AS INTEGER) AS rank, matched, occurrences
FROM c ORDER BY occurrences DESC, matched LIMIT 20
