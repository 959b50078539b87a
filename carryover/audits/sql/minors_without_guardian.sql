-- uses: customers
SELECT src_row, username, birth_date, date_sub('year', birth_date, DATE '2024-01-01')::INTEGER AS age,
       left(coalesce(nullif(mother, ''), nullif(father, '')), 50) AS parent_on_file
FROM customers
WHERE guardian = '' AND birth_date > DATE '2006-01-01' AND birth_date <= DATE '2024-01-01'
