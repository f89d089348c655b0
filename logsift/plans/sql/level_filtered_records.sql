-- uses: _records
SELECT file_path, line_no, level, message FROM records WHERE level = 'ERROR'
