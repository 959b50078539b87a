-- uses: enrolled_clients, build_ledger
WITH entries AS (
    SELECT *, idmov IN (SELECT idmov FROM base_mov) AS is_old,
           CASE WHEN abs(valor) <= 1e13 THEN round_even(valor * 100, 0)::BIGINT ELSE 0 END AS cents
    FROM build_ledger
)
SELECT idcli, count(idmov) AS n_entries,
       coalesce(sum(cents) FILTER (is_old), 0)::BIGINT AS before_cents,
       coalesce(sum(cents) FILTER (NOT is_old AND sitpopmov = 1), 0)::BIGINT AS opening_cents,
       coalesce(sum(cents) FILTER (NOT is_old AND sitpopmov = 6), 0)::BIGINT AS courtesy_cents,
       before_cents + opening_cents + courtesy_cents AS total_cents,
       max(dhmov) AS last_entry
FROM enrolled_clients LEFT JOIN entries USING (idcli)
GROUP BY idcli
