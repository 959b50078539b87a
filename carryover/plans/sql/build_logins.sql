-- uses: granted_logins
SELECT * FROM base_login UNION ALL SELECT idpessoa, login, NULL, NULL FROM granted_logins
