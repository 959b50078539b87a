-- uses: customers, final_logins
SELECT * FROM customers JOIN final_logins USING (src_row, username)
