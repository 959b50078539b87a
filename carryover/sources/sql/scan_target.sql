-- uses: target_rows
SELECT table_name, count(id) AS n_rows, coalesce(max(id), 0) AS max_id
FROM unnest([
    'pessoa', 'pessoafisica', 'cli', 'login', 'vrfxtabhora', 'unidgeo', 'uf', 'locd', 'bairro',
    'mov', 'datapessoa', 'identfpess', 'pessxformacntt', 'endereco'
]) AS names (table_name)
LEFT JOIN target_rows USING (table_name)
GROUP BY table_name
