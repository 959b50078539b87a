-- uses: customers
SELECT first_name, last_name, username, src_row, code, cpf, birth_date, balance, count(*) OVER same - 1 AS n_dropped
FROM customers
WINDOW same AS (PARTITION BY first_name, last_name, username)
QUALIFY src_row = min(src_row) OVER same
