-- uses: _records
, e AS (SELECT matched, CAST(day AS TIMESTAMP) + to_seconds(second_of_day) AS event_at
        FROM records WHERE matched IS NOT NULL AND day IS NOT NULL AND second_of_day IS NOT NULL)
SELECT matched, COUNT(*) AS occurrences, MIN(event_at) AS first_seen, MAX(event_at) AS last_seen FROM e GROUP BY matched
