-- uses: target_rows
WITH pointers (table_name, column_name, row_id, missing_id, parent) AS (
    SELECT 'pessoafisica', 'idpessoa', idpessoa, idpessoa, 'pessoa' FROM base_pessoafisica
    UNION ALL SELECT 'cli', 'idcli', idcli, idcli, 'pessoa' FROM base_cli
    UNION ALL SELECT 'login', 'idlogin', idlogin, idlogin, 'pessoa' FROM base_login
    UNION ALL SELECT 'datapessoa', 'idpessoa', iddtpessoa, idpessoa, 'pessoa' FROM base_datapessoa
    UNION ALL SELECT 'identfpess', 'idpessoa', ididentfpess, idpessoa, 'pessoa' FROM base_identfpess
    UNION ALL SELECT 'pessxformacntt', 'idpessoa', idpessxformacntt, idpessoa, 'pessoa' FROM base_pessxformacntt
    UNION ALL SELECT 'mov', 'idcli', idmov, idcli, 'cli' FROM base_mov
    UNION ALL SELECT 'locd', 'iduf', idunidgeo, parent_id, 'uf' FROM base_unidgeo WHERE kind = 'locd'
    UNION ALL SELECT 'bairro', 'idlocd', idunidgeo, parent_id, 'locd' FROM base_unidgeo WHERE kind = 'bairro'
    UNION ALL SELECT 'pessxformacntt', 'idlocd', idpessxformacntt, idlocd, 'locd' FROM base_pessxformacntt
    UNION ALL SELECT 'endereco', 'idbairro', idpessxformacntt, idbairro, 'bairro' FROM base_pessxformacntt
    WHERE has_endereco
)
SELECT * EXCLUDE (parent) FROM pointers p
WHERE missing_id IS NOT NULL AND NOT EXISTS (FROM target_rows t WHERE t.table_name = p.parent AND t.id = p.missing_id)
