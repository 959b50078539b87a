-- uses: customers, first_cities, build_cities, build_states
SELECT state, city, idlocd, sigla AS linked_state, count(*) AS n_customers
FROM customers LEFT JOIN first_cities USING (city) LEFT JOIN build_cities USING (idlocd)
LEFT JOIN build_states USING (iduf)
WHERE sigla IS DISTINCT FROM state
GROUP BY ALL
