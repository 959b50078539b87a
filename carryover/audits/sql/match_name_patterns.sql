-- uses: ordered_customers, people, build_logins
WITH matches AS (
    SELECT src_row, login AS pattern, idpessoa, true AS exact
    FROM ordered_customers JOIN people USING (first_name, last_name)
    UNION ALL
    SELECT src_row, login, idpessoa, false
    FROM ordered_customers c JOIN people p ON p.first_name LIKE c.first_name AND p.last_name LIKE c.last_name
    WHERE regexp_matches(c.first_name || c.last_name, '[%_]')
      AND (p.first_name <> c.first_name OR p.last_name <> c.last_name)
)
SELECT src_row, count(*) AS n_matches, count(*) FILTER (exact) AS n_exact, min(idpessoa) AS first_match,
       min(idpessoa) FILTER (login LIKE pattern) AS login_match
FROM matches LEFT JOIN build_logins ON idlogin = idpessoa
GROUP BY src_row
