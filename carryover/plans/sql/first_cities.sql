-- uses: build_places, build_cities
SELECT nome AS city, min(idlocd) AS idlocd FROM build_cities JOIN build_places ON idlocd = idunidgeo GROUP BY nome
