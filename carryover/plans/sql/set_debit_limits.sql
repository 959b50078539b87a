-- uses: enrolled_clients, resolved_customers
SELECT c.* REPLACE (coalesce(stated_limit, limdeb) AS limdeb)
FROM enrolled_clients c
LEFT JOIN (
    SELECT DISTINCT ON (idpessoa) * FROM resolved_customers WHERE stated_limit IS NOT NULL ORDER BY login_order DESC
) ON idcli = idpessoa
