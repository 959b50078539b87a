-- uses: new_contacts, build_contacts
SELECT src_row, idpessoa, bare.idpessxformacntt AS attached_contact, bare.idformacntt AS attached_type,
       bare.idpessxformacntt IN (SELECT idpessxformacntt FROM base_pessxformacntt) AS attached_is_existing,
       address.idpessxformacntt AS address_contact, neighbourhood
FROM (
    SELECT *, row_number() OVER (PARTITION BY idpessoa ORDER BY idpessxformacntt) AS k FROM new_contacts
    WHERE idformacntt = 2
) address
JOIN (
    SELECT *, row_number() OVER (PARTITION BY idpessoa ORDER BY idpessxformacntt) AS k FROM build_contacts
    WHERE idpessxformacntt NOT IN (SELECT idpessxformacntt FROM base_pessxformacntt WHERE has_endereco)
) bare USING (idpessoa, k)
