-- uses: customers, assign_ids
SELECT * FROM base_pessoa
UNION ALL
SELECT idpessoa, first_name, last_name, 'F', 0, 1, TIMESTAMP '2024-01-01', 1, TIMESTAMP '2024-01-01'
FROM customers JOIN assign_ids USING (src_row)
