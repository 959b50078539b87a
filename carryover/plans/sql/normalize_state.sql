-- uses: strip_apostrophes
SELECT src_row, state AS written, upper(state) AS state FROM strip_apostrophes
