-- uses: cleaned_rows
SELECT * FROM cleaned_rows WHERE source = 'export'
