-- uses: cleaned_rows
SELECT src_row AS line_id, src_file, received_at, code, username, first_name, last_name, balance, courtesy
FROM cleaned_rows WHERE source = 'follow_up'
