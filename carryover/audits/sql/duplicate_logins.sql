-- uses: build_logins
SELECT login, count(*) AS n_holders, count(*) FILTER (idlogin IN (SELECT idlogin FROM base_login)) AS n_existing,
       min(idlogin) AS first_holder, max(idlogin) AS last_holder
FROM build_logins WHERE login IS NOT NULL
GROUP BY login HAVING count(*) > 1
