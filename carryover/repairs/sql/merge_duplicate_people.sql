-- uses: build_people, build_logins, build_ledger, build_birth_dates, build_documents, build_contacts, build_addresses
WITH grouped AS (
    SELECT idpessoa, min(idpessoa) OVER same AS survivor, count(*) OVER same AS n_merged
    FROM build_people LEFT JOIN build_logins ON idlogin = idpessoa
    WINDOW same AS (
        PARTITION BY nomefantasia, nomecompleto, rtrim(login, '*'),
                     if(nomefantasia || nomecompleto IS NOT NULL AND rtrim(login, '*') <> '', NULL, idpessoa)
    )
), held AS (
    SELECT 'entry' AS kind, idcli AS idpessoa, idmov AS id, NULL AS type, idmov::VARCHAR AS content, true AS pinned FROM build_ledger
    UNION ALL SELECT 'date', idpessoa, iddtpessoa, sitpdata, data::VARCHAR, false FROM build_birth_dates
    UNION ALL SELECT 'document', idpessoa, ididentfpess, sitpidentf, referencia, false FROM build_documents
    UNION ALL SELECT 'contact', idpessoa, idpessxformacntt, idformacntt, referencia,
                     idpessxformacntt IN (SELECT idpessxformacntt FROM build_addresses) FROM build_contacts
), kept AS (
    SELECT survivor AS idpessoa, kind FROM held JOIN grouped USING (idpessoa)
    QUALIFY pinned OR n_merged = 1 OR id = min(id) OVER (PARTITION BY survivor, kind, type, content)
)
SELECT idpessoa, n_merged, count(*) FILTER (kind = 'entry') AS n_entries, count(*) FILTER (kind = 'date') AS n_dates,
       count(*) FILTER (kind = 'document') AS n_documents, count(*) FILTER (kind = 'contact') AS n_contacts
FROM grouped LEFT JOIN kept USING (idpessoa) WHERE idpessoa = survivor GROUP BY ALL
