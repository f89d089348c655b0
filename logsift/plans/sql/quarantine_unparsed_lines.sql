-- uses: _records
SELECT host, file_path, line_no, shipped_at, value FROM parsed WHERE level = ''
