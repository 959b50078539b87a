-- uses: scan_export_csv
WITH customer_export AS MATERIALIZED (
    SELECT src_row, src_file, NULL::TIMESTAMP AS received_at, * EXCLUDE (src_row, src_file) FROM scan_export_csv
)
SELECT * FROM ({{migrate_export}})
