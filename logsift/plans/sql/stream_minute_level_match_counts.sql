-- uses: _records
, e AS (SELECT file_path, line_no, MIN(level) AS level, bool_or(matched IS NOT NULL) AS m,
               MIN(CAST(day AS TIMESTAMP) + to_seconds(second_of_day)) AS event_at,
               MIN(CAST(shipped_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS first_ship
        FROM records WHERE day IS NOT NULL AND second_of_day IS NOT NULL GROUP BY file_path, line_no)
SELECT date_trunc('minute', event_at) AS window_start, level, COUNT(*) AS message_count
FROM e WHERE m AND first_ship IS NOT NULL AND first_ship <= event_at + INTERVAL 2 HOUR GROUP BY 1, 2
