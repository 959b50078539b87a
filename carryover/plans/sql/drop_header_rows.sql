-- uses: sheet_rows
SELECT src_row, name, username FROM sheet_rows WHERE starts_with(username, 'Username') IS NOT TRUE
