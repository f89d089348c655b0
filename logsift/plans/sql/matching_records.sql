-- uses: _records
SELECT file_path, line_no, level, message, matched, length(matched)::BIGINT AS match_length FROM records WHERE matched IS NOT NULL
