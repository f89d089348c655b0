-- uses: _records
-- Expects each line once, as first delivered.
, minutes AS (
  SELECT host, date_trunc('minute', day + to_seconds(second_of_day)) AS m, COUNT(*) AS n, COUNT(*) FILTER (level = 'ERROR') AS e
  FROM records WHERE host IS NOT NULL AND day IS NOT NULL AND second_of_day IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT a.host, a.m, SUM(b.n) FILTER (b.m < a.m) AS nb, SUM(b.n) FILTER (b.m >= a.m) AS na,
    SUM(b.e) FILTER (b.m < a.m) AS eb, SUM(b.e) FILTER (b.m >= a.m) AS ea
  FROM minutes a JOIN minutes b ON a.host = b.host AND b.m >= a.m - INTERVAL 60 MINUTE AND b.m < a.m + INTERVAL 10 MINUTE
  GROUP BY a.host, a.m),
scored AS (
  SELECT *, (eb + ea) / (nb + na) AS p, (ea / na - eb / nb) / sqrt(p * (1 - p) * (1 / nb + 1 / na)) AS score
  FROM compared WHERE nb >= 30 AND na >= 30 AND eb + ea > 0 AND eb + ea < nb + na)
SELECT host, m, nb::BIGINT, na::BIGINT, eb / nb, ea / na, score FROM scored WHERE abs(score) >= 3
