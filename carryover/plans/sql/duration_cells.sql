-- uses: scrubbed_rows
WITH cells AS (
    UNPIVOT (SELECT source, src_row, time_credit, promo_credit FROM scrubbed_rows)
    ON time_credit, promo_credit INTO NAME field VALUE cell
), units AS (
    SELECT *,
           coalesce(try_cast(regexp_extract(cell, '([0-9]+)h', 1) AS DOUBLE), 0) AS h,
           coalesce(try_cast(regexp_extract(cell, '([0-9]+)m', 1) AS DOUBLE), 0) AS m,
           coalesce(try_cast(regexp_extract(cell, '([0-9]+)s', 1) AS DOUBLE), 0) AS s
    FROM cells
)
SELECT source, src_row, field, cell,
       CASE WHEN regexp_full_match(cell, '-?[0-9]+') THEN 'minutes'
            WHEN regexp_full_match(cell, '([0-9]{1,2}h)?([0-9]{1,2}m)?([0-9]{1,2}s)?')
                 AND cell <> '' AND h <= 23 AND m <= 59 AND s <= 61 THEN 'clock'
            ELSE 'other' END AS form,
       CASE form WHEN 'minutes' THEN cell::DOUBLE / 60 WHEN 'clock' THEN (h + m / 60)
           + (s / 60) / 60 ELSE 0 END AS hours
FROM units
