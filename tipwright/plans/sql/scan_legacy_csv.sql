-- uses: legacy_rows
SELECT * EXCLUDE (file_key) FROM legacy_rows
