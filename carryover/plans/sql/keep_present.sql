-- uses: sheet_rows
SELECT src_row, name, username FROM sheet_rows WHERE username IS NOT NULL
