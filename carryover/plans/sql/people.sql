-- uses: build_people
SELECT idpessoa, nomefantasia AS first_name, nomecompleto AS last_name FROM build_people
