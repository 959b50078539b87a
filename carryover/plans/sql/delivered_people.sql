-- uses: build_people, build_natural_people, build_logins, build_clients, build_ledger
-- uses: build_birth_dates, build_documents, build_contacts, build_addresses
SELECT p.idpessoa, nomefantasia, nomecompleto, sexo, login, bfree, limdeb,
       (SELECT max(valor) FROM build_ledger m WHERE m.idcli = p.idpessoa AND sitpopmov = 1) AS balance,
       (SELECT max(valor) FROM build_ledger m WHERE m.idcli = p.idpessoa AND sitpopmov = 6) AS courtesy,
       (SELECT max(data) FROM build_birth_dates WHERE idpessoa = p.idpessoa) AS birth_date,
       (SELECT max(referencia) FROM build_documents WHERE idpessoa = p.idpessoa AND sitpidentf = 1) AS rg,
       (SELECT max(referencia) FROM build_documents WHERE idpessoa = p.idpessoa AND sitpidentf = 2) AS cpf,
       (SELECT count(*) FROM build_contacts WHERE idpessoa = p.idpessoa) AS n_contacts,
       (SELECT count(*) FROM build_contacts JOIN build_addresses USING (idpessxformacntt)
        WHERE idpessoa = p.idpessoa) AS n_addresses
FROM build_people p
LEFT JOIN build_natural_people n ON n.idpessoa = p.idpessoa
LEFT JOIN build_logins ON idlogin = p.idpessoa
LEFT JOIN build_clients ON idcli = p.idpessoa
