-- uses: customers
SELECT (SELECT coalesce(max(idunidgeo), 0) FROM base_unidgeo)
       + row_number() OVER (ORDER BY depth, first_row) AS idunidgeo, *
FROM (
    SELECT 1 AS depth, '' AS parent, state AS nome, min(src_row) AS first_row, count(*) AS n
    FROM customers GROUP BY state
    UNION ALL
    SELECT 2, state, city, min(src_row), count(*) FROM customers GROUP BY state, city
    UNION ALL
    SELECT 3, city, neighbourhood, min(src_row), count(*) FROM customers WHERE city <> '' GROUP BY city, neighbourhood
)
