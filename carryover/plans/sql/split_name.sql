-- uses: customers
SELECT src_row, name, first_name, last_name FROM customers
