-- uses: duration_cells
SELECT src_row, field, cell, form, hours FROM duration_cells WHERE source = 'export'
