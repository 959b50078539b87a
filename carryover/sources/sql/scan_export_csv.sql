-- uses: line_rows
SELECT row_number() OVER (ORDER BY src_file, src_row) AS src_row, * EXCLUDE (src_row, received_at) FROM line_rows
