-- uses: account_versions
WITH standing AS (
    SELECT DISTINCT ON (code, changed) code, changed, status, account_type, debit_limit, city,
           [status, account_type, debit_limit, city] AS tracked
    FROM account_versions WHERE changed IS NOT NULL ORDER BY age DESC
), marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY code ORDER BY changed) AS starts FROM standing
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY code ORDER BY changed)::INTEGER AS period_no FROM marked
)
SELECT code, period_no, min(changed) AS valid_from,
       lead(min(changed)) OVER (PARTITION BY code ORDER BY period_no) AS valid_to,
       status, account_type, debit_limit, city, count(*) AS n_versions
FROM numbered GROUP BY code, period_no, status, account_type, debit_limit, city
