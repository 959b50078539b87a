-- uses: customers
SELECT src_row, username, row_number() OVER (ORDER BY username, src_row) AS login_order FROM customers
