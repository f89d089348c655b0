-- uses: _records
, e AS (SELECT file_path, line_no, MIN(host) AS host, MIN(day) AS day,
               MIN(CAST(day AS TIMESTAMP) + to_seconds(second_of_day)) AS event_at, MIN(shipped_at) AS shipped_at
        FROM records WHERE day IS NOT NULL AND second_of_day IS NOT NULL AND shipped_at IS NOT NULL
        GROUP BY file_path, line_no),
l AS (SELECT host, day, (epoch_us(shipped_at) - epoch_us(event_at)) / 1000000.0 AS lateness FROM e)
SELECT host, day, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lateness > 3600) AS late_lines, MAX(lateness)::DOUBLE AS max_lateness_s
FROM l GROUP BY host, day
