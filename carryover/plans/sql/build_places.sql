-- uses: new_places
SELECT idunidgeo, nome, idinc, dhinc, idalt, dhalt FROM base_unidgeo
UNION ALL
SELECT idunidgeo, nome, 1, TIMESTAMP '2024-01-01', NULL, NULL FROM new_places
