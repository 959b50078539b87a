-- uses: scan_target, check_target_integrity
WITH direct AS MATERIALIZED (
    SELECT table_name, row_id FROM check_target_integrity WHERE column_name IN ('idpessoa', 'idcli', 'idlogin')
), orphans AS MATERIALIZED (
    SELECT *, false AS indirect FROM direct
    UNION ALL
    SELECT 'mov', idmov, true FROM base_mov WHERE idcli IN (SELECT row_id FROM direct WHERE table_name = 'cli')
    UNION ALL
    SELECT 'endereco', idpessxformacntt, true FROM base_pessxformacntt
    WHERE has_endereco AND idpessxformacntt IN (SELECT row_id FROM direct WHERE table_name = 'pessxformacntt')
), cleared AS (
    SELECT table_name, count(*) AS n FROM check_target_integrity ANTI JOIN orphans USING (table_name, row_id) GROUP BY ALL
)
SELECT table_name, n_rows - count(row_id) AS n_kept, count(row_id) AS n_quarantined,
       count(*) FILTER (indirect) AS n_indirect, coalesce(cleared.n, 0) AS n_cleared,
       if(table_name = 'mov', coalesce(sum(valor), 0), NULL) AS valor_quarantined
FROM scan_target LEFT JOIN orphans USING (table_name) LEFT JOIN cleared USING (table_name)
LEFT JOIN base_mov ON idmov = row_id
GROUP BY table_name, n_rows, cleared.n
