-- uses: legacy_rows
SELECT split_part(file_key, '/', 2) AS report_id, * EXCLUDE (file_id, file_key, row_no) FROM legacy_rows
