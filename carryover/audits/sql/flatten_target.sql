WITH dates AS (SELECT DISTINCT ON (idpessoa) * FROM base_datapessoa WHERE sitpdata = 1 ORDER BY iddtpessoa),
documents AS (SELECT DISTINCT ON (idpessoa, sitpidentf) * FROM base_identfpess ORDER BY ididentfpess),
contacts AS (SELECT DISTINCT ON (idpessoa, idformacntt) * FROM base_pessxformacntt ORDER BY idpessxformacntt)
SELECT p.idpessoa, nomefantasia, nomecompleto, sexo, login, bfree, limdeb,
       (SELECT data FROM dates WHERE idpessoa = p.idpessoa) AS birth_date,
       (SELECT referencia FROM documents WHERE idpessoa = p.idpessoa AND sitpidentf = 1) AS rg,
       (SELECT referencia FROM documents WHERE idpessoa = p.idpessoa AND sitpidentf = 2) AS cpf,
       (SELECT referencia FROM contacts WHERE idpessoa = p.idpessoa AND idformacntt = 1) AS phone,
       (SELECT referencia FROM contacts WHERE idpessoa = p.idpessoa AND idformacntt = 2) AS address,
       (SELECT referencia FROM contacts WHERE idpessoa = p.idpessoa AND idformacntt = 3) AS email,
       (SELECT referencia FROM contacts WHERE idpessoa = p.idpessoa AND idformacntt = 4) AS mobile,
       (SELECT referencia FROM contacts WHERE idpessoa = p.idpessoa AND idformacntt = 5) AS guardian,
       (SELECT nome FROM contacts JOIN base_unidgeo ON idlocd = idunidgeo
        WHERE idpessoa = p.idpessoa AND idformacntt = 2) AS city,
       (SELECT count(*) FROM base_mov m WHERE m.idcli = p.idpessoa) AS n_entries
FROM base_pessoa p
LEFT JOIN base_pessoafisica f ON f.idpessoa = p.idpessoa
LEFT JOIN base_login ON idlogin = p.idpessoa
LEFT JOIN base_cli ON idcli = p.idpessoa
