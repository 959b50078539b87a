-- uses: customers
SELECT src_row, father, mother, guardian FROM customers
