-- uses: customers
SELECT src_row, username, balance FROM customers WHERE balance > 0
