-- uses: ordered_customers, people
SELECT idpessoa, login, login_order
FROM (SELECT *, row_number() OVER (PARTITION BY first_name, last_name ORDER BY login_order) AS k FROM ordered_customers)
JOIN (
    SELECT *, row_number() OVER (PARTITION BY first_name, last_name ORDER BY idpessoa) AS k
    FROM people WHERE idpessoa NOT IN (SELECT idlogin FROM base_login)
) USING (first_name, last_name, k)
