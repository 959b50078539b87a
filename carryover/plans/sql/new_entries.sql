-- uses: receivers
SELECT (SELECT coalesce(max(idmov), 0) FROM base_mov) + row_number() OVER (ORDER BY login_order, sitpopmov) AS idmov,
       idcli, TIMESTAMP '2024-01-01' AS dhmov, valor, sitpopmov, NULL::BIGINT AS idcon,
       TIMESTAMP '2024-01-01' AS dtvalidcred, 1 AS idinc, TIMESTAMP '2024-01-01' AS dhinc, src_row
FROM (
    SELECT src_row, login_order, balance_to AS idcli, balance AS valor, 1 AS sitpopmov FROM receivers
    UNION ALL
    SELECT src_row, login_order, courtesy_to, courtesy, 6 FROM receivers
)
WHERE idcli IS NOT NULL
