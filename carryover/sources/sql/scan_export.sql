-- uses: sheet_rows
SELECT * EXCLUDE (src_file, received_at) FROM sheet_rows
