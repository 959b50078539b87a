-- uses: account_versions
SELECT code, source, position, changed, username, balance,
       CASE WHEN min(source) OVER (PARTITION BY code) = 'follow_up' THEN 'inserted'
            WHEN source = 'follow_up' THEN 'updated' ELSE 'kept' END AS action
FROM account_versions
QUALIFY age = max(age) OVER (PARTITION BY code)
