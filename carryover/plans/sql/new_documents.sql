-- uses: receivers, claim_tax_ids
SELECT (SELECT coalesce(max(ididentfpess), 0) FROM base_identfpess)
           + row_number() OVER (ORDER BY login_order, sitpidentf) AS ididentfpess,
       idpessoa, sitpidentf, referencia,
       1 AS idinc, TIMESTAMP '2024-01-01' AS dhinc, 1 AS idalt, TIMESTAMP '2024-01-01' AS dhalt
FROM (
    SELECT login_order, rg_to AS idpessoa, 1 AS sitpidentf, rg AS referencia FROM receivers
    UNION ALL
    SELECT login_order, idpessoa, 2, cpf FROM claim_tax_ids
)
WHERE idpessoa IS NOT NULL
