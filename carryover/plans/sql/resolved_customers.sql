-- uses: ordered_customers, people, granted_logins
-- The customers with the rising list of their holders, and the first of them.
WITH held AS (
    SELECT idlogin AS idpessoa, login, 0 AS since FROM base_login WHERE login <> ''
    UNION ALL SELECT idlogin, '', 0 FROM base_login WHERE login = idlogin::VARCHAR
    UNION ALL SELECT idpessoa, login, login_order FROM granted_logins WHERE login <> ''
), lists AS (
    SELECT src_row, list(idpessoa ORDER BY idpessoa) AS ids
    FROM ordered_customers JOIN (SELECT * FROM people JOIN held USING (idpessoa)) USING (first_name, last_name, login)
    WHERE since <= login_order
    GROUP BY src_row
)
SELECT c.*, coalesce(ids, []) AS holders, ids[1] AS idpessoa,
       -- Customers of different circles share no holder.
       dense_rank() OVER (ORDER BY first_name, last_name, regexp_replace(login, '^-?[0-9]+$', '')) AS circle
FROM ordered_customers c LEFT JOIN lists USING (src_row)
