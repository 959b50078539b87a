-- uses: split_lines
SELECT src_file, sum(n_copies)::BIGINT AS n_delivered, count(*) AS n_lines,
       count(*) FILTER (len(fields) = 36) AS n_sound,
       count(*) FILTER (len(fields) <> 36) AS n_wrong_width,
       count(*) FILTER (fields IS NULL) AS n_malformed,
       min(line_id) FILTER (len(fields) IS DISTINCT FROM 36) AS first_bad_line,
       n_sound = n_lines AS accepted
FROM split_lines GROUP BY src_file
