-- uses: customers
WITH numbers AS (SELECT src_row, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM customers WHERE cpf IS NOT NULL)
SELECT *,
       CASE WHEN length(digits) <> 12 THEN 'bad_length'
            WHEN digits = repeat(digits[1], 12) THEN 'placeholder'
            WHEN [10 * list_sum([digits[i]::INTEGER * (n + 1 - i) FOR i IN range(1, n)]) % 11 % 10 FOR n IN [11, 12]]
                 = [digits[11]::INTEGER, digits[12]::INTEGER] THEN 'valid'
            ELSE 'bad_check' END AS verdict,
       count(*) OVER (PARTITION BY digits) AS n_sharing
FROM numbers
