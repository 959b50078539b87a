-- uses: strip_apostrophes
SELECT src_row, coalesce(state, 'UF') AS state, coalesce(city, 'Cidade') AS city,
       coalesce(neighbourhood, 'Bairro') AS neighbourhood
FROM strip_apostrophes
