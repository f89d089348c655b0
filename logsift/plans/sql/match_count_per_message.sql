-- uses: _records
SELECT file_path, line_no, level, len(regexp_extract_all(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}'))::BIGINT AS match_count
FROM records WHERE matched IS NOT NULL
