-- The export with missing markers as null.
SELECT src_row, src_file, received_at,
       CASE WHEN COLUMNS(* EXCLUDE (src_row, src_file, received_at)) NOT IN (
           '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
           'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN COLUMNS(* EXCLUDE (src_row, src_file, received_at)) END
FROM customer_export
