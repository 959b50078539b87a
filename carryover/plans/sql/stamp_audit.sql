-- uses: assign_ids, new_places
SELECT 'pessoa' AS table_name, idpessoa AS row_id,
       1 AS idinc, TIMESTAMP '2024-01-01' AS dhinc, 1 AS idalt, TIMESTAMP '2024-01-01' AS dhalt
FROM assign_ids
UNION ALL
SELECT 'unidgeo', idunidgeo, 1, TIMESTAMP '2024-01-01', NULL, NULL FROM new_places
