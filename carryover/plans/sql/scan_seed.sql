-- uses: scan_target
SELECT table_name, max_id + 1 AS next_id FROM scan_target
WHERE table_name IN ('pessoa', 'unidgeo', 'mov', 'datapessoa', 'identfpess', 'pessxformacntt')
