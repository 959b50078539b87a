-- uses: customers
SELECT state, city, neighbourhood, count(*) AS n_customers, min(src_row) AS first_row,
       (SELECT min(idunidgeo) FROM base_unidgeo WHERE kind = 'uf' AND nome = state) AS iduf,
       (SELECT min(idunidgeo) FROM base_unidgeo WHERE kind = 'locd' AND nome = city) AS idlocd,
       (SELECT min(idunidgeo) FROM base_unidgeo
           WHERE kind = 'bairro' AND upper(nome) = upper(neighbourhood)) AS idbairro
FROM customers GROUP BY state, city, neighbourhood
