-- uses: customers
SELECT * FROM (
    SELECT src_row, unnest([1, 2, 3, 4, 5]) AS idformacntt,
           unnest([phone, address, email, mobile, guardian]) AS referencia
    FROM customers
)
WHERE referencia IS NOT NULL
