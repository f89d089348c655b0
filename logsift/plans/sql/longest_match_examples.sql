-- uses: _records
, r AS (SELECT level, length(matched)::BIGINT AS match_length, matched, file_path, line_no,
               ROW_NUMBER() OVER (PARTITION BY level ORDER BY length(matched) DESC, file_path, line_no) AS rn
        FROM records WHERE matched IS NOT NULL)
SELECT level, match_length, matched, file_path, line_no FROM r WHERE rn = 1
