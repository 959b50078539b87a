-- uses: cleaned_rows
-- Every customer with a code, from either source; `age` numbers a code's versions from the oldest.
SELECT *, row_number() OVER (PARTITION BY code ORDER BY changed NULLS FIRST, source, position) AS age
FROM (
    SELECT *, src_row AS position,
           CASE WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND changed_at >= '0001' THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END AS changed
    FROM cleaned_rows WHERE code IS NOT NULL
)
