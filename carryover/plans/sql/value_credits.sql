-- uses: customers
SELECT src_row, username, first_name, last_name, time_hours, promo_hours, balance, courtesy FROM customers
