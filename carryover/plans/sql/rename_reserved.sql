-- uses: customers
SELECT src_row, username, if(upper(username) = 'ADMIN', username || '_1', username) AS wanted FROM customers
