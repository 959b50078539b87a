-- uses: sheet_rows, resolve_person
WITH originals AS (SELECT min(src_row) AS src_row, * EXCLUDE (src_row, src_file, received_at)
    FROM customer_export GROUP BY ALL)
SELECT src_file, count(*) AS n_rows,
       count(*) FILTER (username IS NULL) AS n_no_username,
       count(*) FILTER (starts_with(username, 'Username')) AS n_header,
       count(login_order) AS n_customers,
       count(login_order) FILTER (src_row NOT IN (SELECT src_row FROM originals)) AS n_repeats,
       count(login_order) FILTER (idpessoa IS NULL) AS n_unresolved
FROM sheet_rows LEFT JOIN resolve_person USING (src_row)
GROUP BY src_file
