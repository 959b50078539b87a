-- uses: customers
WITH rates AS (
    SELECT valor AS rate FROM base_vrfxtabhora WHERE isfinite(valor) AND valor > 0 UNION SELECT 2.5
), valued AS (
    SELECT rate, round_even(((time_hours * rate + prepaid) - owed) * 100, 0) / 100 AS balance,
           round_even((promo_hours * rate) * 100, 0) / 100 AS courtesy
    FROM rates LEFT JOIN customers ON true
)
SELECT rate, count(*) FILTER (balance > 0) AS n_in_credit,
       coalesce(sum(balance) FILTER (balance > 0), 0) AS credit_total,
       count(*) FILTER (balance < 0) AS n_in_debt, coalesce(sum(-balance) FILTER (balance < 0), 0) AS debt_total,
       coalesce(sum(courtesy) FILTER (courtesy > 0), 0) AS courtesy_total
FROM valued GROUP BY rate
