-- uses: customers
SELECT e.received_at::DATE AS received_day, count(DISTINCT e.src_file) AS n_files, count(*) AS n_rows,
       count(c.src_row) AS n_customers, count(c.src_row) - count(balance) AS n_unreadable,
       coalesce(sum(balance) FILTER (balance > 0), 0) AS credit_total,
       coalesce(sum(-balance) FILTER (balance < 0), 0) AS debt_total
FROM customer_export e LEFT JOIN customers c ON c.src_row = e.src_row
GROUP BY received_day
