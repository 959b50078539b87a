-- uses: resolved_customers
SELECT src_row, login_order, login, idpessoa, len(holders) AS n_holders,
       idpessoa IN (SELECT idpessoa FROM base_pessoa) IS TRUE AS is_existing
FROM resolved_customers
