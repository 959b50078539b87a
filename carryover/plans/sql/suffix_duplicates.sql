-- uses: final_logins, rename_reserved
SELECT src_row, login, login <> wanted AS marked FROM final_logins JOIN rename_reserved USING (src_row)
