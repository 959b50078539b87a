-- uses: resolved_customers
-- For each customer, the holders whom the existing target doesn't bar from each kind of new row.
WITH holder AS (SELECT src_row, unnest(holders) AS id FROM resolved_customers), marked AS (
    SELECT *,
           EXISTS (FROM base_mov WHERE idcli = id) AS has_entry,
           EXISTS (FROM base_mov WHERE idcli = id AND sitpopmov = 6) AS has_courtesy,
           EXISTS (FROM base_datapessoa WHERE idpessoa = id) AS has_date,
           EXISTS (FROM base_identfpess WHERE idpessoa = id AND sitpidentf = 1) AS has_rg,
           EXISTS (FROM base_identfpess WHERE idpessoa = id AND sitpidentf = 2) AS has_cpf
    FROM holder
)
SELECT src_row,
       list(id ORDER BY id) FILTER (NOT has_entry) AS for_balance,
       list(id ORDER BY id) FILTER (NOT has_courtesy) AS for_courtesy,
       list(id ORDER BY id) FILTER (NOT has_date) AS for_date,
       list(id ORDER BY id) FILTER (NOT has_rg) AS for_rg,
       list(id ORDER BY id) FILTER (NOT has_cpf) AS for_cpf
FROM marked GROUP BY src_row
