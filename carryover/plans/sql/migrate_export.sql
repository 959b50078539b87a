-- uses: scan_target, build_people, build_natural_people, build_clients, build_logins, set_hourly_rate
-- uses: build_places, build_states, build_cities, build_neighbourhoods
-- uses: build_ledger, build_birth_dates, build_documents, build_contacts, build_addresses
WITH delivered AS (
    SELECT 'pessoa' AS table_name, idpessoa AS id, NULL::DOUBLE AS valor FROM build_people
    UNION ALL SELECT 'pessoafisica', idpessoa, NULL FROM build_natural_people
    UNION ALL SELECT 'cli', idcli, NULL FROM build_clients
    UNION ALL SELECT 'login', idlogin, NULL FROM build_logins
    UNION ALL SELECT 'vrfxtabhora', id, valor FROM set_hourly_rate
    UNION ALL SELECT 'unidgeo', idunidgeo, NULL FROM build_places
    UNION ALL SELECT 'uf', iduf, NULL FROM build_states
    UNION ALL SELECT 'locd', idlocd, NULL FROM build_cities
    UNION ALL SELECT 'bairro', idbairro, NULL FROM build_neighbourhoods
    UNION ALL SELECT 'mov', idmov, valor FROM build_ledger
    UNION ALL SELECT 'datapessoa', iddtpessoa, NULL FROM build_birth_dates
    UNION ALL SELECT 'identfpess', ididentfpess, NULL FROM build_documents
    UNION ALL SELECT 'pessxformacntt', idpessxformacntt, NULL FROM build_contacts
    UNION ALL SELECT 'endereco', idpessxformacntt, NULL FROM build_addresses
)
SELECT table_name, count(id) AS n_rows, count(id) - earlier.n_rows AS n_added, coalesce(max(id), 0) AS max_id,
       if(table_name IN ('mov', 'vrfxtabhora'), coalesce(sum(valor), 0), NULL) AS valor_total
FROM scan_target earlier LEFT JOIN delivered USING (table_name)
GROUP BY table_name, earlier.n_rows
