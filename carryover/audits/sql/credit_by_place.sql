-- uses: customers
SELECT (3 - bit_count(grouping(c.state, c.city, c.neighbourhood)))::INTEGER AS depth,
       coalesce(c.state, '') AS state, coalesce(c.city, '') AS city, coalesce(c.neighbourhood, '') AS neighbourhood,
       count(*) AS n_customers, count(*) FILTER (account_type = 'Acesso Grátis') AS n_free,
       coalesce(sum(balance) FILTER (balance > 0), 0) AS credit_total,
       coalesce(sum(-balance) FILTER (balance < 0), 0) AS debt_total,
       coalesce(sum(courtesy) FILTER (courtesy > 0), 0) AS courtesy_total
FROM customers c
GROUP BY ROLLUP (c.state, c.city, c.neighbourhood) HAVING count(*) > 0
