-- uses: _records
, c AS (SELECT regexp_replace(message, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS text, COUNT(*) AS record_count
        FROM records WHERE level = 'ERROR' GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY record_count DESC, text) AS INTEGER) AS rank, text, record_count
FROM c ORDER BY record_count DESC, text LIMIT 20
