SELECT DISTINCT ON (idcli) idcli, idmov, sitpopmov, valor FROM base_mov WHERE idcli IS NOT NULL ORDER BY idmov
