-- uses: _records
, lines AS (SELECT file_path, line_no, MIN(value) AS value FROM log_lines GROUP BY file_path, line_no),
lv AS (SELECT l.*, regexp_extract(l.value, '([^\n\r\x{85}\x{2028}\x{2029}]*)[ \t\n\x0B\f\r]*\[[^\n\r\x{85}\x{2028}\x{2029}]*\][ \t\n\x0B\f\r]*(INFO|WARN|DEBUG|ERROR)[ \t\n\x0B\f\r]*\-[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]*)', 2) AS level,
              regexp_extract(l.value, '([^\n\r\x{85}\x{2028}\x{2029}]*)[ \t\n\x0B\f\r]*\[[^\n\r\x{85}\x{2028}\x{2029}]*\][ \t\n\x0B\f\r]*(INFO|WARN|DEBUG|ERROR)[ \t\n\x0B\f\r]*\-[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]*)', 3) AS message
       FROM lines l),
errs AS (SELECT file_path, line_no, message FROM lv WHERE level = 'ERROR'),
nxt AS (SELECT e.file_path, e.line_no,
               (SELECT MIN(x.line_no) FROM lv x WHERE x.file_path = e.file_path AND x.line_no > e.line_no AND x.level <> '') AS next_record
        FROM errs e),
cont AS (SELECT n.file_path, n.line_no, x.line_no AS cl, x.value
         FROM nxt n JOIN lv x ON x.file_path = n.file_path AND x.line_no > n.line_no
              AND (n.next_record IS NULL OR x.line_no < n.next_record)),
numbered AS (SELECT *, cl - line_no AS step, ROW_NUMBER() OVER (PARTITION BY file_path, line_no ORDER BY cl) AS k FROM cont),
chain AS (SELECT file_path, line_no, COUNT(*) AS n, string_agg(value, chr(10) ORDER BY cl) AS trace
          FROM numbered WHERE step = k GROUP BY file_path, line_no)
SELECT e.file_path, e.line_no, e.message, COALESCE(c.n, 0) AS continuation_lines, COALESCE(c.trace, '') AS trace
FROM errs e LEFT JOIN chain c ON e.file_path = c.file_path AND e.line_no = c.line_no
