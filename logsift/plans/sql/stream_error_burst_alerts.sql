-- uses: _records
, e AS (SELECT file_path, line_no, MIN(host) AS host, MIN(level) AS level,
               MIN(CAST(day AS TIMESTAMP) + to_seconds(second_of_day)) AS event_at,
               MIN(CAST(shipped_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS first_ship
        FROM records WHERE day IS NOT NULL AND second_of_day IS NOT NULL GROUP BY file_path, line_no)
SELECT host, date_trunc('minute', event_at) AS window_start, COUNT(*) AS error_count
FROM e WHERE level = 'ERROR' AND host IS NOT NULL AND first_ship IS NOT NULL AND first_ship <= event_at + INTERVAL 2 HOUR
GROUP BY 1, 2 HAVING COUNT(*) >= 5
