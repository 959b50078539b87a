-- uses: ordered_customers, granted_logins
SELECT first_name, last_name, username, src_row, idpessoa
FROM ordered_customers JOIN granted_logins USING (login_order) SEMI JOIN base_pessoa USING (idpessoa)
