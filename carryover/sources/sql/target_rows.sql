-- The key of every row of the existing target, and its amount where the table has one.
SELECT 'pessoa' AS table_name, idpessoa AS id, NULL::DOUBLE AS valor FROM base_pessoa
UNION ALL SELECT 'pessoafisica', idpessoa, NULL FROM base_pessoafisica
UNION ALL SELECT 'cli', idcli, NULL FROM base_cli
UNION ALL SELECT 'login', idlogin, NULL FROM base_login
UNION ALL SELECT 'vrfxtabhora', id, valor FROM base_vrfxtabhora
UNION ALL SELECT 'unidgeo', idunidgeo, NULL FROM base_unidgeo
UNION ALL SELECT kind, idunidgeo, NULL FROM base_unidgeo WHERE kind IN ('uf', 'locd', 'bairro')
UNION ALL SELECT 'mov', idmov, valor FROM base_mov
UNION ALL SELECT 'datapessoa', iddtpessoa, NULL FROM base_datapessoa
UNION ALL SELECT 'identfpess', ididentfpess, NULL FROM base_identfpess
UNION ALL SELECT 'pessxformacntt', idpessxformacntt, NULL FROM base_pessxformacntt
UNION ALL SELECT 'endereco', idpessxformacntt, NULL FROM base_pessxformacntt WHERE has_endereco
