-- uses: resolve_person, assign_ids, customers, build_natural_people
SELECT src_row, login, own.idpessoa AS own_person, r.idpessoa AS resolved_person, is_existing,
       count(*) OVER (PARTITION BY r.idpessoa) AS n_sharing, sex IS DISTINCT FROM sexo AS sex_differs
FROM resolve_person r JOIN assign_ids own USING (src_row) JOIN customers USING (src_row)
LEFT JOIN build_natural_people n ON n.idpessoa = r.idpessoa
QUALIFY r.idpessoa <> own.idpessoa
