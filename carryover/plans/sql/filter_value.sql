-- uses: customers
SELECT src_row, username, first_name, last_name FROM customers WHERE account_type = 'Acesso Grátis'
