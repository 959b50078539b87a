-- uses: customers, final_logins, build_people, build_logins, build_natural_people, build_clients
-- uses: build_birth_dates, build_documents, build_contacts, new_entries
WITH firsts AS (
    SELECT nomefantasia AS first_name, nomecompleto AS last_name, login, min(idpessoa) AS idpessoa
    FROM build_people JOIN build_logins ON idlogin = idpessoa GROUP BY ALL
), resolved AS MATERIALIZED (
    SELECT customers.*, idpessoa
    FROM customers JOIN final_logins USING (src_row) LEFT JOIN firsts USING (first_name, last_name, login)
), stated AS (
    SELECT src_row, src_file, idpessoa,
           unnest(['sex', 'birth_date', 'rg', 'cpf', 'phone', 'address', 'email', 'mobile', 'guardian']) AS field,
           unnest([sex, birth_date::VARCHAR, rg, cpf, phone, address, email, mobile, guardian]) AS text, NULL::DOUBLE AS number
    FROM resolved
    UNION ALL
    SELECT src_row, src_file, idpessoa, unnest(['debit_limit', 'balance', 'courtesy']),
           NULL, unnest([stated_limit, nullif(balance, 0), nullif(courtesy, 0)])
    FROM resolved
), held (idpessoa, field, text, number) AS (
    SELECT idpessoa, 'sex', sexo, NULL::DOUBLE FROM build_natural_people
    UNION ALL SELECT idcli, 'debit_limit', NULL, limdeb FROM build_clients
    UNION ALL SELECT idpessoa, 'birth_date', data::VARCHAR, NULL FROM build_birth_dates WHERE sitpdata = 1
    UNION ALL SELECT idpessoa, ['rg', 'cpf'][sitpidentf], referencia, NULL FROM build_documents WHERE sitpidentf > 0
    UNION ALL SELECT idpessoa, ['phone', 'address', 'email', 'mobile', 'guardian'][idformacntt], referencia, NULL
              FROM build_contacts WHERE idformacntt > 0
    UNION ALL SELECT idcli, if(sitpopmov = 1, 'balance', 'courtesy'), NULL, valor FROM new_entries
), judged AS (
    SELECT src_row, src_file, field,
           CASE WHEN idpessoa IS NULL THEN 'no_person'
                WHEN bool_or(held.text = stated.text OR held.number = stated.number) THEN 'arrived'
                WHEN count(held.text) + count(held.number) > 0 THEN 'differs'
                ELSE 'missing' END AS outcome
    FROM stated LEFT JOIN held USING (idpessoa, field)
    WHERE stated.text <> '' OR stated.number IS NOT NULL
    GROUP BY src_row, src_file, field, idpessoa
)
SELECT src_file, field, outcome, count(*) AS n_customers, min(src_row) AS first_row FROM judged GROUP BY ALL
