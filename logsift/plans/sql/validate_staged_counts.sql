-- uses: _records
SELECT run_id, interval_s, file_name, value FROM staged_counts WHERE NOT regexp_matches(value, '(\d+)\s+(\d+)')
