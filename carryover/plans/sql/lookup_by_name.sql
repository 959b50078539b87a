-- uses: customers
SELECT src_row, city, (SELECT min(idunidgeo) FROM base_unidgeo WHERE upper(nome) = upper(city)) AS idunidgeo
FROM customers
