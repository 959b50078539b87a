-- uses: new_contacts
SELECT * EXCLUDE (has_endereco, idbairro, cep) FROM base_pessxformacntt
UNION ALL
SELECT * EXCLUDE (src_row, neighbourhood), 1, TIMESTAMP '2024-01-01', NULL, NULL FROM new_contacts
