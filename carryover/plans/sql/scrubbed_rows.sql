-- uses: sheet_rows, line_rows
-- The customers of the export and of the follow-up lines, without apostrophes.
SELECT source, src_row, src_file, received_at,
       replace(COLUMNS(* EXCLUDE (source, src_row, src_file, received_at)), '''', '')
FROM (SELECT 'export' AS source, * FROM sheet_rows UNION ALL SELECT 'follow_up', * FROM line_rows)
WHERE NOT starts_with(username, 'Username')
