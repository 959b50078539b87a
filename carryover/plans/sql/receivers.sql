-- uses: resolved_customers, open_holders
-- Who gets each customer's balance, courtesy credit, birth date and identity card, turn by turn.
WITH RECURSIVE turns AS (
    SELECT circle, row_number() OVER (PARTITION BY circle ORDER BY login_order) AS k, balance, courtesy, birth_date,
           rg, o.*
    FROM resolved_customers JOIN open_holders o USING (src_row)
), walk AS (
    SELECT DISTINCT circle, 0::BIGINT AS k, NULL::BIGINT AS src_row,
           NULL::BIGINT AS balance_to, NULL::BIGINT AS courtesy_to, NULL::BIGINT AS date_to, NULL::BIGINT AS rg_to,
           []::BIGINT[] AS with_entry, []::BIGINT[] AS with_courtesy, []::BIGINT[] AS with_date, []::BIGINT[] AS with_rg
    FROM turns
    UNION ALL
    SELECT circle, k, src_row, b, c, d, r, with_entry || [b, c], with_courtesy || [c], with_date || [d], with_rg || [r]
    FROM (
        SELECT t.circle, t.k, t.src_row, with_entry, with_courtesy, with_date, with_rg,
               if(balance > 0, [id FOR id IN for_balance IF NOT list_contains(with_entry, id)][1], NULL) AS b,
               if(courtesy > 0, [id FOR id IN for_courtesy IF NOT list_contains(with_courtesy, id)][1], NULL) AS c,
               if(birth_date IS NULL, NULL, [id FOR id IN for_date IF NOT list_contains(with_date, id)][1]) AS d,
               if(rg IS NULL, NULL, [id FOR id IN for_rg IF NOT list_contains(with_rg, id)][1]) AS r
        FROM walk JOIN turns t ON t.circle = walk.circle AND t.k = walk.k + 1
    )
)
SELECT c.*, balance_to, courtesy_to, date_to, rg_to FROM resolved_customers c LEFT JOIN walk USING (src_row)
