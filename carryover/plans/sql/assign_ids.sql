-- uses: customers
SELECT src_row, (SELECT coalesce(max(idpessoa), 0) FROM base_pessoa) + row_number() OVER (ORDER BY src_row) AS idpessoa
FROM customers
