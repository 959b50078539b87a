-- uses: scan_export
WITH cells AS (SELECT * EXCLUDE (src_row) FROM scan_export), frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (UNPIVOT cells ON COLUMNS(*) INTO NAME column_name VALUE cell) GROUP BY ALL
)
SELECT column_name, position::INTEGER AS position,
       (SELECT count(*) FROM cells) - coalesce(sum(n), 0)::BIGINT AS n_missing,
       coalesce(sum(n), 0)::BIGINT AS n_present,
       count(cell) AS n_distinct, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_count
FROM (
    SELECT column_name, row_number() OVER () AS position
    FROM (DESCRIBE SELECT * EXCLUDE (src_row, src_file, received_at) FROM customer_export)
)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, position
