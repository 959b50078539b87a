-- uses: flag_free_access, people, filter_value, resolve_person
SELECT idcli, first_name AS nomefantasia, last_name AS nomecompleto, count(*) AS n_sources, min(src_row) AS first_source
FROM flag_free_access c JOIN people ON idpessoa = idcli JOIN filter_value USING (first_name, last_name)
WHERE bfree = 1
  AND idcli NOT IN (SELECT idcli FROM base_cli WHERE bfree = 1)
  AND NOT EXISTS (FROM resolve_person r SEMI JOIN filter_value USING (src_row) WHERE r.idpessoa = c.idcli)
GROUP BY ALL
