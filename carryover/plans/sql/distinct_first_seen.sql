-- uses: customers
SELECT state, city, min(src_row) AS first_row, count(*) AS n_rows FROM customers GROUP BY state, city
