-- uses: customers
SELECT *, login_holder IS NULL AND cpf_holder IS NULL AND n_namesakes = 0 AS is_new
FROM (
    SELECT src_row,
           (SELECT min(idlogin) FROM base_login WHERE login = username) AS login_holder,
           (SELECT min(idpessoa) FROM base_identfpess WHERE sitpidentf = 2 AND referencia = cpf) AS cpf_holder,
           (SELECT count(*) FROM base_pessoa
               WHERE nomefantasia = first_name AND nomecompleto = last_name) AS n_namesakes
    FROM customers
)
