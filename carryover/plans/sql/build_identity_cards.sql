-- uses: new_documents
SELECT * FROM new_documents WHERE sitpidentf = 1
