-- uses: new_documents
SELECT * FROM base_identfpess UNION ALL SELECT * FROM new_documents
