-- uses: customers
SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY balance DESC, src_row)::INTEGER AS position,
       src_row, username, balance, balance / sum(balance) OVER (PARTITION BY src_file) AS share
FROM customers WHERE balance > 0
QUALIFY position <= 5
