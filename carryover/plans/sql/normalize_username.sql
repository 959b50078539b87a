-- uses: strip_apostrophes, customers
SELECT src_row, s.username AS written, c.username FROM strip_apostrophes s JOIN customers c USING (src_row)
