-- uses: customers
WITH patterns AS (SELECT DISTINCT username, regexp_matches(username, '[%_]') AS wild FROM customers)
SELECT username, count(*) AS n_matches, min(idlogin) AS first_match
FROM (
    SELECT * FROM patterns JOIN base_login ON login = username WHERE NOT wild
    UNION ALL
    SELECT * FROM patterns JOIN base_login ON login LIKE username WHERE wild
)
GROUP BY username
