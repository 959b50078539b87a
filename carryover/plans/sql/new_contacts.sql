-- uses: unpivot_typed, resolved_customers, first_cities
SELECT (SELECT coalesce(max(idpessxformacntt), 0) FROM base_pessxformacntt)
           + row_number() OVER (ORDER BY login_order, idformacntt) AS idpessxformacntt,
       idpessoa, idformacntt, referencia, idlocd, src_row, neighbourhood
FROM unpivot_typed JOIN resolved_customers USING (src_row) LEFT JOIN first_cities USING (city)
WHERE idpessoa IS NOT NULL
