-- uses: receivers
SELECT * FROM base_datapessoa
UNION ALL
SELECT (SELECT coalesce(max(iddtpessoa), 0) FROM base_datapessoa) + row_number() OVER (ORDER BY login_order),
       date_to, 1, birth_date, 1, TIMESTAMP '2024-01-01', 1, TIMESTAMP '2024-01-01'
FROM receivers WHERE date_to IS NOT NULL
