-- uses: customers
SELECT idpessoa, nomefantasia AS first_name, nomecompleto AS last_name
FROM base_pessoa SEMI JOIN customers c ON nomefantasia = c.first_name AND nomecompleto = c.last_name
