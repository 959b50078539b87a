-- uses: new_entries
SELECT * FROM base_mov UNION ALL SELECT * EXCLUDE (src_row) FROM new_entries
