-- uses: attached_addresses, build_neighbourhoods, build_places
SELECT idpessxformacntt, idbairro, cep FROM base_pessxformacntt WHERE has_endereco
UNION ALL
SELECT attached_contact, idbairro, NULL
FROM attached_addresses
LEFT JOIN (
    SELECT upper(nome) AS folded, min(idbairro) AS idbairro
    FROM build_neighbourhoods JOIN build_places ON idbairro = idunidgeo GROUP BY folded
) ON folded = upper(neighbourhood)
