-- uses: customers
SELECT src_row, time_hours, prepaid, owed, balance FROM customers
