-- uses: _records
, c AS (SELECT host, COUNT(*) AS n FROM log_lines WHERE host IS NOT NULL GROUP BY host)
SELECT host, n::DOUBLE AS row_estimate FROM c WHERE n > 0.05 * (SELECT SUM(n) FROM c)
