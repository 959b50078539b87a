-- uses: attached_addresses
SELECT * EXCLUDE (neighbourhood) FROM attached_addresses WHERE attached_contact <> address_contact
