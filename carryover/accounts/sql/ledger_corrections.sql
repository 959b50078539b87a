-- uses: customers, resolve_person, new_entries, account_versions
WITH owners AS (
    SELECT code, arg_min(idpessoa, src_row) AS idcli FROM customers JOIN resolve_person USING (src_row)
    WHERE idpessoa IS NOT NULL GROUP BY code
), newest AS (
    SELECT code, unnest([1, 6]) AS sitpopmov, unnest([balance, courtesy]) AS amount
    FROM (FROM account_versions QUALIFY age = max(age) OVER (PARTITION BY code))
), positions AS (
    SELECT code, sitpopmov, idcli, sum(posted) AS posted, sum(due) AS due
    FROM (
        SELECT code, sitpopmov, idcli, valor AS posted, 0 AS due FROM new_entries JOIN customers USING (src_row)
        UNION ALL
        SELECT code, sitpopmov, idcli, 0, greatest(amount, 0) FROM newest JOIN owners USING (code)
    ) JOIN newest USING (code, sitpopmov)
    WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT code, sitpopmov, idcli,
       (SELECT coalesce(max(idmov), 0) FROM new_entries) + row_number() OVER (ORDER BY code, sitpopmov, idcli) AS idmov,
       posted, due, round_even((due - posted) * 100, 0) / 100 AS valor
FROM positions WHERE valor <> 0
