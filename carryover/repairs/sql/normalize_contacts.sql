-- uses: customers
WITH forms AS (
    SELECT src_row, field,
           if(field = 'email', translate(regexp_replace(cell, '^ +| +$', '', 'g'),
                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              regexp_replace(cell, '[^0-9]', '', 'g')) AS normalized
    FROM (UNPIVOT (SELECT src_row, phone, mobile, email FROM customers)
        ON phone, mobile, email INTO NAME field VALUE cell)
)
SELECT *,
       if(field = 'email', regexp_full_match(normalized, '[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+'),
          length(normalized) BETWEEN 8 AND 15 AND replace(normalized, normalized[1], '') <> '') AS usable,
       count(*) OVER (PARTITION BY field, normalized) AS n_sharing
FROM forms
