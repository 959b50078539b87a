-- uses: customers
SELECT src_row, username FROM customers ANTI JOIN base_login ON username = login
