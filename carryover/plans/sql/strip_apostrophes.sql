-- uses: scrubbed_rows
SELECT * EXCLUDE (source, src_file, received_at) FROM scrubbed_rows WHERE source = 'export'
