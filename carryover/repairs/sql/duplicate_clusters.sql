-- uses: customers, check_tax_ids, normalize_contacts
WITH RECURSIVE identifiers AS (
    SELECT src_row, 'cpf' AS field, digits AS value FROM check_tax_ids WHERE verdict = 'valid'
    UNION ALL
    SELECT src_row, field, normalized FROM normalize_contacts
    WHERE usable AND field <> 'phone' AND normalized <> 'naotem@example.com'
), stars AS (
    SELECT src_row AS a, min(src_row) OVER (PARTITION BY field, value) AS b FROM identifiers
), edges AS MATERIALIZED (
    SELECT a, b FROM stars WHERE a <> b UNION SELECT b, a FROM stars WHERE a <> b
), reached AS (
    SELECT src_row, src_row AS origin FROM customers
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = src_row WHERE origin < b
)
SELECT src_row, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY src_row
