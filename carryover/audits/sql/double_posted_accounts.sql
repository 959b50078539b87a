-- uses: new_entries, customers
SELECT code, sitpopmov, count(*) AS n_entries, sum(valor) AS posted_total, min(src_row) AS first_row,
       list_sum(list(valor ORDER BY src_row)[2:]) AS excess
FROM new_entries JOIN customers USING (src_row)
WHERE code IS NOT NULL
GROUP BY code, sitpopmov HAVING count(*) > 1
