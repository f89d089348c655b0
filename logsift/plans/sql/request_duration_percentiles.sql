-- uses: _records
-- Expects each line once, as first delivered.
, durations AS (
  SELECT service, day, regexp_extract(message, 'request [0-9]+ completed in ([0-9]{1,18}) ms', 1)::BIGINT AS ms
  FROM records LEFT JOIN log_hosts USING (host) WHERE regexp_matches(message, 'request [0-9]+ completed in ([0-9]{1,18}) ms')),
sorted AS (SELECT service, day, list(ms ORDER BY ms) AS ms, COUNT(*) AS n FROM durations GROUP BY service, day)
SELECT service, day, n, ms[(n * 50 + 99) // 100], ms[(n * 95 + 99) // 100], ms[(n * 99 + 99) // 100], ms[n] FROM sorted
