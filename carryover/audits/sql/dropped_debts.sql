-- uses: resolved_customers
SELECT src_row, username, idpessoa, -balance AS debt, stated_limit AS debit_limit, -balance > stated_limit AS over_limit
FROM resolved_customers WHERE balance < 0
