-- uses: receivers
SELECT src_row, kind, amount,
       CASE WHEN amount IS NULL THEN 'unreadable' WHEN amount = 0 THEN 'zero' WHEN amount < 0 THEN 'negative'
            WHEN idpessoa IS NULL THEN 'unresolved' WHEN receiver IS NULL THEN 'blocked' ELSE 'posted' END AS outcome
FROM (
    SELECT src_row, 'balance' AS kind, balance AS amount, idpessoa, balance_to AS receiver FROM receivers
    UNION ALL
    SELECT src_row, 'courtesy', courtesy, idpessoa, courtesy_to FROM receivers
)
