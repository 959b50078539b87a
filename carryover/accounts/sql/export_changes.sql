-- uses: account_versions, scrubbed_rows
WITH latest AS (
    SELECT v.code AS account, age, s.* EXCLUDE (src_row, src_file, received_at)
    FROM (SELECT DISTINCT ON (code, source) * FROM account_versions ORDER BY age DESC) v
    JOIN scrubbed_rows s ON s.source = v.source AND s.src_row = v.src_row
), cells AS (
    FROM latest UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (account, age, source))))
)
SELECT account AS code, field, o.cell AS old_value, n.cell AS new_value, n.age < o.age AS is_stale
FROM cells o JOIN cells n USING (account, field)
WHERE o.source = 'export' AND n.source = 'follow_up' AND o.cell IS DISTINCT FROM n.cell
