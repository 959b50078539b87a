-- uses: customers, assign_ids
SELECT * FROM base_pessoafisica
UNION ALL
SELECT * FROM (
    SELECT idpessoa, sex FROM customers JOIN assign_ids USING (src_row)
    UNION ALL
    SELECT idpessoa, sex
    FROM base_pessoa
    JOIN (SELECT DISTINCT ON (first_name, last_name) * FROM customers ORDER BY src_row)
      ON nomefantasia = first_name AND nomecompleto = last_name
) ANTI JOIN base_pessoafisica USING (idpessoa)
