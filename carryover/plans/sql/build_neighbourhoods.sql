-- uses: new_places, build_places, build_states, build_cities, first_cities
SELECT idunidgeo AS idbairro, parent_id AS idlocd FROM base_unidgeo WHERE kind = 'bairro'
UNION ALL
SELECT vacant.idunidgeo, first_cities.idlocd
FROM (SELECT *, row_number() OVER (PARTITION BY nome ORDER BY first_row) AS k FROM new_places WHERE depth = 3) wanted
JOIN (
    SELECT *, row_number() OVER (PARTITION BY nome ORDER BY idunidgeo) AS k FROM build_places
    WHERE idunidgeo NOT IN (
        SELECT iduf FROM build_states UNION SELECT idlocd FROM build_cities
        UNION SELECT idunidgeo FROM base_unidgeo WHERE kind = 'bairro'
    )
) vacant USING (nome, k)
LEFT JOIN first_cities ON city = wanted.parent
