-- Parsed records of log_lines, written for DuckDB (RE2). Java's `.` stops at
-- \n \r U+0085 U+2028 U+2029 and Java's \s is [ \t\n\x0B\f\r]; both are
-- spelled out so the RE2 search finds the same leftmost match.
WITH parsed AS (
  SELECT host, file_path, line_no, shipped_at, value,
    regexp_extract(value, '([^\n\r\x{85}\x{2028}\x{2029}]*)[ \t\n\x0B\f\r]*\[[^\n\r\x{85}\x{2028}\x{2029}]*\][ \t\n\x0B\f\r]*(INFO|WARN|DEBUG|ERROR)[ \t\n\x0B\f\r]*\-[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]*)', 1) AS clock,
    regexp_extract(value, '([^\n\r\x{85}\x{2028}\x{2029}]*)[ \t\n\x0B\f\r]*\[[^\n\r\x{85}\x{2028}\x{2029}]*\][ \t\n\x0B\f\r]*(INFO|WARN|DEBUG|ERROR)[ \t\n\x0B\f\r]*\-[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]*)', 2) AS level,
    regexp_extract(value, '([^\n\r\x{85}\x{2028}\x{2029}]*)[ \t\n\x0B\f\r]*\[[^\n\r\x{85}\x{2028}\x{2029}]*\][ \t\n\x0B\f\r]*(INFO|WARN|DEBUG|ERROR)[ \t\n\x0B\f\r]*\-[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]*)', 3) AS message
  FROM log_lines
),
records AS (
  SELECT host, file_path, line_no, shipped_at, value, clock, level, message,
    CASE WHEN regexp_matches(clock, '^[ \t]*([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)\.\d{1,3}(\D|$)') THEN
      CAST(regexp_extract(clock, '^[ \t]*([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)\.\d{1,3}(\D|$)', 1) AS BIGINT) * 3600
      + CAST(regexp_extract(clock, '^[ \t]*([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)\.\d{1,3}(\D|$)', 2) AS BIGINT) * 60
      + CAST(regexp_extract(clock, '^[ \t]*([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)\.\d{1,3}(\D|$)', 3) AS BIGINT)
    END AS second_of_day,
    NULLIF(regexp_extract(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0), '') AS matched,
    TRY_CAST(NULLIF(regexp_extract(file_path, '(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)', 1), '') AS DATE) AS day
  FROM parsed
  WHERE level <> ''
),
timed_matches AS (
  SELECT *, second_of_day - second_of_day % 60 AS bin_start
  FROM records WHERE matched IS NOT NULL AND second_of_day IS NOT NULL
)
