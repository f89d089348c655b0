-- uses: _records
SELECT host, file_path, line_no, shipped_at, clock, level, message, second_of_day, matched FROM records
