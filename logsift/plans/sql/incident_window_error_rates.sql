-- uses: _records
, e AS (SELECT file_path, line_no, MIN(host) AS host, MIN(level) AS level,
               MIN(CAST(day AS TIMESTAMP) + to_seconds(second_of_day)) AS event_at
        FROM records WHERE day IS NOT NULL AND second_of_day IS NOT NULL GROUP BY file_path, line_no),
i AS (SELECT incident_id, host, CAST(opened_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS o, CAST(closed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS c
      FROM incidents WHERE closed_at IS NOT NULL),
j AS (SELECT i.incident_id, i.host, COUNT(e.event_at) AS records, COUNT(e.event_at) FILTER (WHERE e.level = 'ERROR') AS error_records
      FROM i LEFT JOIN e ON e.host = i.host AND e.event_at >= i.o AND e.event_at < i.c GROUP BY i.incident_id, i.host)
SELECT incident_id, host, records, error_records, CASE WHEN records > 0 THEN error_records / records END AS error_rate FROM j
