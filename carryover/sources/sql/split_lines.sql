-- Each distinct line with its fields, still quoted; the list is null if the line is malformed.
SELECT line_id, src_file, received_at, count(*) AS n_copies,
       CASE WHEN regexp_full_match(',' || raw_line, '(,("([^"\r\n]|"")*"|[^",\r\n]*))+')
            THEN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)', 1) END AS fields
FROM export_lines
GROUP BY line_id, src_file, received_at, raw_line
