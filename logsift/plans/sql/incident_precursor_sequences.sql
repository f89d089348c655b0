-- uses: _records
-- Expects each line once, as first delivered.
, logged AS (
  SELECT DISTINCT incident_id, calm, day + to_seconds(second_of_day) AS at,
    trim(regexp_replace(regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS kind
  FROM records JOIN incidents USING (host) CROSS JOIN range(2) r(calm)
  WHERE level IN ('WARN', 'ERROR') AND day + to_seconds(second_of_day) < opened_at::TIMESTAMP - to_days(calm::INT)
    AND day + to_seconds(second_of_day) >= opened_at::TIMESTAMP - to_days(calm::INT) - INTERVAL 2 HOUR),
held AS (
  SELECT DISTINCT a.incident_id, a.calm, a.kind AS k1, b.kind AS k2, NULL AS k3
  FROM logged a JOIN logged b ON a.incident_id = b.incident_id AND a.calm = b.calm AND a.at < b.at
  UNION ALL
  SELECT DISTINCT a.incident_id, a.calm, a.kind, b.kind, c.kind
  FROM logged a JOIN logged b ON a.incident_id = b.incident_id AND a.calm = b.calm AND a.at < b.at
    JOIN logged c ON c.incident_id = b.incident_id AND c.calm = b.calm AND b.at < c.at)
SELECT k1, k2, k3, COUNT(*) FILTER (calm = 0) AS before, COUNT(*) FILTER (calm = 1) AS calm_count
FROM held GROUP BY k1, k2, k3 HAVING before > calm_count AND before * 20 >= (SELECT COUNT(*) FROM incidents)
