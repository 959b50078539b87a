-- uses: scrubbed_rows, duration_cells
-- The customers of both sources, cleaned and valued at 2.50 an hour.
SELECT r.* REPLACE (
           regexp_replace(username, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS username,
           upper(coalesce(state, 'UF')) AS state,
           coalesce(city, 'Cidade') AS city,
           coalesce(neighbourhood, 'Bairro') AS neighbourhood
       ),
       left(split_part(coalesce(name, ''), ' ', 1), 20) AS first_name,
       left(regexp_extract(coalesce(name, ''), '(?s) (.*)', 1), 50) AS last_name,
       if(coalesce(father, '') = '', '', left(coalesce(mother, ''), 50)) AS guardian,
       CASE WHEN regexp_matches(birth_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_raw >= '0001'
            THEN try_cast(left(birth_raw, 10) AS DATE) END AS birth_date,
       strftime(birth_date, '%Y.%m.%d') AS birth_text,
       CASE WHEN regexp_full_match(coalesce(money_credit, '0'), '-?[0-9]{1,12}(\.[0-9]+)?')
            THEN coalesce(money_credit, '0')::DOUBLE END AS prepaid,
       CASE WHEN regexp_full_match(coalesce(debit, '0'), '-?[0-9]{1,12}(\.[0-9]+)?')
            THEN coalesce(debit, '0')::DOUBLE END AS owed,
       CASE WHEN regexp_full_match(debit_limit, '-?[0-9]{1,12}(\.[0-9]+)?')
           THEN debit_limit::DOUBLE END AS stated_limit,
       coalesce(t.hours, 0) AS time_hours,
       coalesce(p.hours, 0) AS promo_hours,
       round_even(((time_hours * 2.5 + prepaid) - owed) * 100, 0) / 100 + 0.0 AS balance,
       round_even((promo_hours * 2.5) * 100, 0) / 100 + 0.0 AS courtesy
FROM scrubbed_rows r
LEFT JOIN duration_cells t ON t.source = r.source AND t.src_row = r.src_row AND t.field = 'time_credit'
LEFT JOIN duration_cells p ON p.source = r.source AND p.src_row = r.src_row AND p.field = 'promo_credit'
