-- uses: flag_free_access, set_debit_limits
SELECT f.* REPLACE (l.limdeb AS limdeb) FROM flag_free_access f JOIN set_debit_limits l USING (idcli)
