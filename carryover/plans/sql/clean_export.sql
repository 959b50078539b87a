-- uses: customers
SELECT src_row, code, username, name, first_name, last_name, account_type, sex, state, city, neighbourhood,
       guardian, birth_date, birth_text, rg, cpf, phone, address, email, mobile
FROM customers
