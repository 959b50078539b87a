-- uses: customers
SELECT * FROM (
    SELECT cpf, count(*) AS n_customers, count(DISTINCT username) AS n_usernames, min(username) AS first_username,
           EXISTS (FROM base_identfpess WHERE sitpidentf = 2 AND referencia = cpf) AS in_target
    FROM customers WHERE cpf IS NOT NULL GROUP BY cpf
)
WHERE n_usernames > 1 OR in_target
