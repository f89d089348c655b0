-- uses: _records
SELECT file_path, line_no, clock, level, matched IS NOT NULL AS has_match FROM records WHERE second_of_day IS NULL
