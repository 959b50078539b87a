-- uses: enrolled_clients, people, filter_value
SELECT * REPLACE (
    if(idcli IN (SELECT idpessoa FROM people SEMI JOIN filter_value USING (first_name, last_name)), 1, bfree) AS bfree
)
FROM enrolled_clients
