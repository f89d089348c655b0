-- uses: _records
-- Expects each line once, as first delivered.
, errors AS (
  SELECT trim(regexp_replace(regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS signature, day, host
  FROM records WHERE level = 'ERROR' AND day IS NOT NULL),
dated AS (SELECT *, MIN(day) OVER (PARTITION BY signature) AS first_day FROM errors)
SELECT signature, first_day, COUNT(*) FILTER (day = first_day), COUNT(DISTINCT host) FILTER (day = first_day), COUNT(*)
FROM dated GROUP BY signature, first_day
