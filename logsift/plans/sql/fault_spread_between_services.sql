-- uses: _records
-- Expects each line once, as first delivered.
, x AS (
  SELECT service, day::DATE - DATE '1970-01-01' AS d, (day::DATE - DATE '1970-01-01') * 1440 + second_of_day // 60 AS t, COUNT(*) AS n
  FROM records JOIN log_hosts USING (host) WHERE level = 'ERROR' AND day IS NOT NULL AND second_of_day IS NOT NULL GROUP BY ALL),
minutes AS (SELECT unnest(generate_series((SELECT MIN(t) FROM x), (SELECT MAX(t) FROM x))) AS t),
filled AS (
  SELECT service, minutes.t, COALESCE(n, 0) AS n FROM minutes CROSS JOIN (SELECT DISTINCT service FROM x) s LEFT JOIN x USING (service, t)),
stats AS (SELECT service, AVG(n) AS mean, STDDEV_POP(n) AS sd, COUNT(*) AS total FROM filled GROUP BY service HAVING MIN(n) < MAX(n)),
lags AS (
  SELECT a.service AS a, b.service AS b, lag, COALESCE((
    SELECT SUM(p.n * q.n) FROM x p JOIN x q ON q.t = p.t + lag WHERE p.service = a.service AND q.service = b.service), 0) AS s
  FROM stats a JOIN stats b ON a.service <> b.service CROSS JOIN range(31) r(lag)),
best AS (SELECT * FROM lags QUALIFY ROW_NUMBER() OVER (PARTITION BY a, b ORDER BY s DESC, lag) = 1)
SELECT a, b, lag, (s / p.total - p.mean * q.mean) / (p.sd * q.sd)
FROM best JOIN stats p ON p.service = a JOIN stats q ON q.service = b
