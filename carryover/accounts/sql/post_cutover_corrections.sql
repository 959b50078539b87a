WITH base_pessoa AS (FROM base_pessoa LIMIT 0),
     base_pessoafisica AS (FROM base_pessoafisica LIMIT 0),
     base_cli AS (FROM base_cli LIMIT 0),
     base_login AS (FROM base_login LIMIT 0),
     base_unidgeo AS (FROM base_unidgeo LIMIT 0),
     base_mov AS (FROM base_mov LIMIT 0),
     base_datapessoa AS (FROM base_datapessoa LIMIT 0),
     base_identfpess AS (FROM base_identfpess LIMIT 0),
     base_pessxformacntt AS (FROM base_pessxformacntt LIMIT 0)
SELECT * FROM ({{ledger_corrections}})
