-- uses: _records
, p AS (SELECT run_id, interval_s, TRY_CAST(regexp_extract(value, '(\d+)\s+(\d+)', 1) AS BIGINT) AS bin,
               TRY_CAST(regexp_extract(value, '(\d+)\s+(\d+)', 2) AS BIGINT) AS message_count
        FROM staged_counts WHERE regexp_matches(value, '(\d+)\s+(\d+)'))
SELECT run_id, message_count,
       printf('%02d:%02d:%02d.000', ((bin * interval_s) % 86400) // 3600, (((bin * interval_s) % 86400) // 60) % 60, ((bin * interval_s) % 86400) % 60) AS interval_start
FROM p WHERE bin IS NOT NULL AND message_count IS NOT NULL
