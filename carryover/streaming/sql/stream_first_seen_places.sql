-- uses: new_places
SELECT ['uf', 'locd', 'bairro'][depth] AS kind, parent, nome AS name, first_row, n AS n_customers FROM new_places
