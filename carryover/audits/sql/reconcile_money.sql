-- uses: trace_credits
SELECT kind, outcome, count(*) AS n_customers, sum(amount) AS total FROM trace_credits GROUP BY kind, outcome
