-- uses: people
SELECT * FROM base_cli
UNION ALL
SELECT idpessoa, 1, 2, NULL, NULL FROM people WHERE idpessoa NOT IN (SELECT idcli FROM base_cli)
