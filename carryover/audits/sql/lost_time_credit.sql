-- uses: duration_hours
WITH compact AS (
    SELECT *, replace(replace(lower(cell), ' ', ''), 'min', 'm') AS text FROM duration_hours WHERE form = 'other'
), units AS (
    SELECT *, [('0' || n)::DOUBLE FOR n IN CASE
        WHEN regexp_full_match(text, '[0-9]{1,6}:[0-9]{1,6}:[0-9]{1,6}') THEN split(text, ':')
        WHEN text <> '' AND regexp_full_match(text, '([0-9]{1,6}h)?([0-9]{1,6}m)?([0-9]{1,6}s)?')
        THEN [regexp_extract(text, '([0-9]+)' || unit, 1) FOR unit IN ['h', 'm', 's']] END] AS n
    FROM compact
)
SELECT src_row, field, cell, (n[1] + n[2] / 60) + (n[3] / 60) / 60 AS lost_hours,
       round_even((lost_hours * 2.5) * 100, 0) / 100 AS lost_value
FROM units
