-- uses: _records
-- Expects each line once, as first delivered.
, hits AS (
  SELECT incident_id, level, day + to_seconds(second_of_day) >= opened_at::TIMESTAMP AS inside,
    trim(regexp_replace(regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS signature
  FROM records JOIN incidents USING (host) WHERE day + to_seconds(second_of_day) >= opened_at::TIMESTAMP - INTERVAL 24 HOUR
    AND day + to_seconds(second_of_day) < closed_at::TIMESTAMP),
kinds AS (SELECT incident_id, level, signature, COUNT(*) FILTER (inside) AS i, COUNT(*) FILTER (NOT inside) AS b FROM hits GROUP BY ALL),
compared AS (SELECT *, SUM(i) OVER w AS all_i, SUM(b) OVER w AS all_b FROM kinds WINDOW w AS (PARTITION BY incident_id)),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY i * greatest(all_b, 1) - b * all_i DESC, level, signature) AS place
  FROM compared WHERE i * greatest(all_b, 1) > b * all_i)
SELECT incident_id, place, level, signature, i, b, i - b * all_i / greatest(all_b, 1) FROM ranked WHERE place <= 5
