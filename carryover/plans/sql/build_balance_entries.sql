-- uses: new_entries
SELECT * EXCLUDE (src_row) FROM new_entries WHERE sitpopmov = 1
