-- uses: _records
-- Expects each line once, as first delivered.
, undated AS (
  SELECT DISTINCT file_path FROM log_lines WHERE NOT regexp_matches(file_path, '(^|/)\d{4}-\d{2}-\d{2}(/|$)')),
votes AS (
  SELECT file_path, CASE WHEN second_of_day * 1000000 <= epoch_us(shipped_at) % 86400000000 THEN shipped_at::TIMESTAMP::DATE
    ELSE shipped_at::TIMESTAMP::DATE - 1 END AS day, COUNT(*) AS n
  FROM records JOIN undated USING (file_path) WHERE second_of_day IS NOT NULL AND shipped_at IS NOT NULL GROUP BY ALL)
SELECT file_path, FIRST(day ORDER BY n DESC, day) AS day, COALESCE(SUM(n), 0)::BIGINT AS votes, COALESCE(MAX(n), 0) AS agreeing_votes
FROM undated LEFT JOIN votes USING (file_path) GROUP BY file_path
