-- uses: account_versions
SELECT DISTINCT ON (code) code, position AS line_id, changed, username, status, balance, courtesy
FROM account_versions WHERE source = 'follow_up' ORDER BY age DESC
