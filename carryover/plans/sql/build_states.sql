-- uses: build_places, customers
SELECT idunidgeo AS iduf, sigla FROM base_unidgeo WHERE kind = 'uf'
UNION ALL
SELECT idunidgeo, nome FROM build_places
WHERE nome IN (SELECT state FROM customers) AND idunidgeo NOT IN (SELECT idunidgeo FROM base_unidgeo WHERE kind = 'uf')
