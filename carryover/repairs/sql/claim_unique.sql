-- uses: customers
-- Claims that share their username or their number with another are walked in order.
WITH RECURSIVE claims AS (
    SELECT username, cpf, src_row, count(*) OVER (PARTITION BY username)
           + count(*) OVER (PARTITION BY cpf) > 2 AS rivalled
    FROM customers WHERE cpf IS NOT NULL
), turns AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY username, src_row) AS k FROM claims WHERE rivalled
), walk AS (
    SELECT 0::BIGINT AS k, false AS accepted, []::VARCHAR[] AS usernames, []::VARCHAR[] AS numbers
    UNION ALL
    SELECT t.k, NOT (list_contains(usernames, username) OR list_contains(numbers, cpf)) AS wins,
           if(wins, usernames || [username], usernames), if(wins, numbers || [cpf], numbers)
    FROM walk JOIN turns t ON t.k = walk.k + 1
)
SELECT username, cpf, src_row FROM claims WHERE NOT rivalled
UNION ALL
SELECT username, cpf, src_row FROM turns JOIN walk USING (k) WHERE accepted
