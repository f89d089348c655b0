-- uses: _records
, i AS (SELECT host, opened_at, COALESCE(closed_at, TIMESTAMPTZ '2026-10-31 00:00:00+00') AS end_at, severity, incident_id FROM incidents),
o AS (SELECT *, MAX(end_at) OVER (PARTITION BY host ORDER BY opened_at, incident_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM i),
s AS (SELECT *, SUM(CASE WHEN prev_end IS NULL OR opened_at > prev_end THEN 1 ELSE 0 END)
                 OVER (PARTITION BY host ORDER BY opened_at, incident_id) AS period FROM o)
SELECT host, MIN(opened_at) AS period_start, MAX(end_at) AS period_end, COUNT(*) AS incidents, MIN(severity) AS worst_severity
FROM s GROUP BY host, period
