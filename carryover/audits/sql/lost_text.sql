-- uses: customers
WITH fields (src_row, field, original, kept) AS (
    SELECT src_row, 'first_name', split_part(name, ' ', 1), first_name FROM customers
    UNION ALL SELECT src_row, 'last_name', regexp_extract(name, '(?s) (.*)', 1), last_name FROM customers
    UNION ALL SELECT src_row, 'mother', mother, guardian FROM customers
    UNION ALL SELECT src_row, 'father', father, '' FROM customers
)
SELECT *, (length(original) - length(kept))::INTEGER AS n_lost FROM fields WHERE original <> kept
