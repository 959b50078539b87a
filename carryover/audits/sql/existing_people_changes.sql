-- uses: build_natural_people, build_clients, granted_logins, new_entries
-- uses: build_birth_dates, new_documents, new_contacts
WITH changes (idpessoa, table_name, inserted) AS (
    SELECT idpessoa, 'pessoafisica', true FROM build_natural_people ANTI JOIN base_pessoafisica USING (idpessoa)
    UNION ALL SELECT idcli, 'cli', idcli NOT IN (SELECT idcli FROM base_cli)
    FROM (FROM build_clients EXCEPT FROM base_cli)
    UNION ALL SELECT idpessoa, 'login', true FROM granted_logins
    UNION ALL SELECT idcli, 'mov', true FROM new_entries
    UNION ALL SELECT idpessoa, 'datapessoa', true FROM build_birth_dates ANTI JOIN base_datapessoa USING (iddtpessoa)
    UNION ALL SELECT idpessoa, 'identfpess', true FROM new_documents
    UNION ALL SELECT idpessoa, 'pessxformacntt', true FROM new_contacts
)
SELECT idpessoa, table_name, count(*) FILTER (inserted) AS n_inserted, count(*) FILTER (NOT inserted) AS n_updated
FROM changes SEMI JOIN base_pessoa USING (idpessoa)
GROUP BY idpessoa, table_name
