-- uses: customers
SELECT src_row, birth_raw, birth_date, birth_text FROM customers
