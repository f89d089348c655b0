-- uses: _records
, per_line AS (
  SELECT p.file_path, p.line_no, MIN(p.host) AS host, bool_or(p.level <> '') AS is_record,
         MIN(r.second_of_day) AS s_min, MAX(r.second_of_day) AS s_max, MIN(p.shipped_at) AS t_min, MAX(p.shipped_at) AS t_max
  FROM parsed p LEFT JOIN (SELECT DISTINCT file_path, line_no, second_of_day FROM records) r
    ON p.file_path = r.file_path AND p.line_no = r.line_no
  GROUP BY p.file_path, p.line_no)
SELECT file_path, MAX(host) AS host,
       TRY_CAST(NULLIF(regexp_extract(file_path, '(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)', 1), '') AS DATE) AS day,
       COUNT(*) AS line_count, COUNT(*) FILTER (WHERE is_record) AS record_count,
       MIN(s_min) AS first_second, MAX(s_max) AS last_second, MIN(t_min) AS first_shipped_at, MAX(t_max) AS last_shipped_at
FROM per_line GROUP BY file_path
