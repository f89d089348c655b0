-- uses: _records
-- Expects each line once, as first delivered.
, lags AS (
  SELECT host, day, (epoch_us(shipped_at) - epoch_us(day::TIMESTAMP) - second_of_day * 1000000) / 1000000.0 AS lag_s
  FROM records WHERE host IS NOT NULL AND shipped_at IS NOT NULL AND day IS NOT NULL AND second_of_day IS NOT NULL),
days AS (SELECT host, day, COUNT(*) AS records, MIN(lag_s)::DOUBLE AS min_lag_s, MEDIAN(lag_s::DOUBLE) AS median_lag_s
         FROM lags GROUP BY host, day)
SELECT *, median_lag_s - LAG(median_lag_s) OVER (PARTITION BY host ORDER BY day) AS drift_s FROM days
