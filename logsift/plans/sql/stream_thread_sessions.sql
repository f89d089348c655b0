-- uses: _records
, t AS (SELECT file_path, line_no, MIN(host) AS host,
               MIN(CASE WHEN strpos(value, '[') > 0 AND strpos(substr(value, strpos(value, '[') + 1), ']') > 0
                        THEN substr(value, strpos(value, '[') + 1, strpos(substr(value, strpos(value, '[') + 1), ']') - 1) END) AS thread,
               MIN(CAST(day AS TIMESTAMP) + to_seconds(second_of_day)) AS event_at
        FROM records WHERE day IS NOT NULL AND second_of_day IS NOT NULL GROUP BY file_path, line_no),
g AS (SELECT *, CASE WHEN event_at - LAG(event_at) OVER (PARTITION BY host, thread ORDER BY event_at) <= INTERVAL 30 SECOND
                     THEN 0 ELSE 1 END AS new_session
      FROM t WHERE host IS NOT NULL AND thread IS NOT NULL),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY host, thread ORDER BY event_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT host, thread, MIN(event_at) AS session_start, MAX(event_at) AS session_end, COUNT(*) AS record_count
FROM s GROUP BY host, thread, sid
