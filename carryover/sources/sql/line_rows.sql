-- uses: split_lines
-- The cells of the sound lines, with missing markers as null. They take the export's column names.
WITH unquoted AS (
    SELECT *, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts
    FROM split_lines WHERE len(fields) = 36
), cells AS (
    SELECT *, [CASE WHEN t NOT IN (
        '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN t END FOR t IN texts] AS c
    FROM unquoted
)
SELECT * FROM customer_export WHERE false
UNION ALL
SELECT line_id, src_file, received_at,
       c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8], c[9], c[10], c[11], c[12],
       c[13], c[14], c[15], c[16], c[17], c[18], c[19], c[20], c[21], c[22], c[23], c[24],
       c[25], c[26], c[27], c[28], c[29], c[30], c[31], c[32], c[33], c[34], c[35], c[36]
FROM cells
