-- uses: new_places, build_places, build_states
SELECT idunidgeo AS idlocd, parent_id AS iduf FROM base_unidgeo WHERE kind = 'locd'
UNION ALL
SELECT vacant.idunidgeo,
       (SELECT min(iduf) FROM build_states JOIN build_places p ON iduf = p.idunidgeo WHERE p.nome = wanted.parent)
FROM (SELECT *, row_number() OVER (PARTITION BY nome ORDER BY first_row) AS k FROM new_places WHERE depth = 2) wanted
JOIN (
    SELECT *, row_number() OVER (PARTITION BY nome ORDER BY idunidgeo) AS k FROM build_places
    WHERE idunidgeo NOT IN (SELECT iduf FROM build_states UNION SELECT idunidgeo FROM base_unidgeo WHERE kind = 'locd')
       OR idunidgeo IN (SELECT idunidgeo FROM new_places WHERE depth = 2)
) vacant USING (nome, k)
