-- uses: sheet_rows, customers, duration_hours
WITH findings AS (
    SELECT src_row, 'username' AS field, 'no_username' AS issue FROM sheet_rows
    WHERE username IS NULL AND code IS NOT NULL
    UNION ALL
    SELECT src_row, 'username', 'header_like' FROM sheet_rows
    WHERE starts_with(username, 'Username') AND length(username) > 8
    UNION ALL SELECT src_row, 'username', 'blank_username' FROM customers WHERE username = ''
    UNION ALL SELECT src_row, 'name', 'no_first_name' FROM customers WHERE first_name = ''
    UNION ALL SELECT src_row, 'name', 'wildcard' FROM customers WHERE regexp_matches(name, '[%_]')
    UNION ALL SELECT src_row, 'username', 'wildcard' FROM customers WHERE regexp_matches(username, '[%_]')
    UNION ALL SELECT src_row, 'debit', 'bad_amount' FROM customers WHERE owed IS NULL
    UNION ALL SELECT src_row, 'money_credit', 'bad_amount' FROM customers WHERE prepaid IS NULL
    UNION ALL
    SELECT src_row, 'debit_limit', 'bad_amount' FROM customers WHERE debit_limit IS NOT NULL AND stated_limit IS NULL
    UNION ALL SELECT src_row, field, 'bad_duration' FROM duration_hours WHERE form = 'other'
    UNION ALL SELECT src_row, 'birth_raw', 'bad_date' FROM customers
    WHERE birth_raw NOT IN ('', '0') AND birth_date IS NULL
)
SELECT src_row, field, issue,
       CASE field WHEN 'username' THEN username WHEN 'name' THEN name WHEN 'birth_raw' THEN birth_raw
                  WHEN 'debit' THEN debit WHEN 'money_credit' THEN money_credit WHEN 'debit_limit' THEN debit_limit
                  WHEN 'time_credit' THEN time_credit ELSE promo_credit END AS cell
FROM findings JOIN customer_export USING (src_row)
