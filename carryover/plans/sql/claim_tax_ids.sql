-- uses: resolved_customers, open_holders
-- Claims that share their number or their circle with another are walked in one line; others alone.
WITH RECURSIVE claims AS (
    SELECT src_row, login_order, cpf, len(holders) > 0 AS resolved, for_cpf,
           EXISTS (FROM base_identfpess WHERE sitpidentf = 2 AND referencia = cpf) AS known,
           if(count(*) OVER (PARTITION BY cpf) + count(*) OVER (PARTITION BY circle) > 2, 0, login_order) AS line
    FROM resolved_customers LEFT JOIN open_holders USING (src_row)
    WHERE cpf IS NOT NULL
), turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY login_order) AS k FROM claims
), walk AS (
    SELECT DISTINCT line, 0::BIGINT AS k, NULL::VARCHAR AS outcome, NULL::BIGINT AS idpessoa,
           []::BIGINT[] AS persons, []::VARCHAR[] AS numbers
    FROM turns
    UNION ALL
    SELECT line, k, verdict, if(verdict = 'accepted', holder, NULL),
           if(verdict = 'accepted', persons || [holder], persons), if(verdict = 'accepted', numbers || [cpf], numbers)
    FROM (
        SELECT t.line, t.k, cpf, persons, numbers,
               [id FOR id IN for_cpf IF NOT list_contains(persons, id)][1] AS holder,
               CASE WHEN NOT resolved THEN 'unresolved' WHEN holder IS NULL THEN 'holders_taken'
                    WHEN known OR list_contains(numbers, cpf) THEN 'number_taken' ELSE 'accepted' END AS verdict
        FROM walk JOIN turns t ON t.line = walk.line AND t.k = walk.k + 1
    )
)
SELECT src_row, login_order, cpf, outcome, idpessoa FROM turns JOIN walk USING (line, k)
