-- uses: customers, duplicate_clusters
WITH members AS (
    SELECT *,
           count(*) OVER (PARTITION BY cluster_id, name) AS n_name,
           count(*) OVER (PARTITION BY cluster_id, birth_date) AS n_birth_date,
           count(*) OVER (PARTITION BY cluster_id, cpf) AS n_cpf,
           count(*) OVER (PARTITION BY cluster_id, email) AS n_email,
           count(*) OVER (PARTITION BY cluster_id, mobile) AS n_mobile,
           code IS NULL OR src_row = max(src_row) OVER (PARTITION BY cluster_id, code) AS represents
    FROM customers JOIN duplicate_clusters USING (src_row)
)
SELECT cluster_id, count(*) AS n_customers, count(*) FILTER (represents) AS n_accounts,
       first(name ORDER BY n_name DESC, src_row DESC) FILTER (name <> '') AS name,
       first(birth_date ORDER BY n_birth_date DESC, src_row DESC) FILTER (birth_date IS NOT NULL) AS birth_date,
       first(cpf ORDER BY n_cpf DESC, src_row DESC) FILTER (cpf <> '') AS cpf,
       first(email ORDER BY n_email DESC, src_row DESC) FILTER (email <> '') AS email,
       first(mobile ORDER BY n_mobile DESC, src_row DESC) FILTER (mobile <> '') AS mobile,
       try_cast(coalesce(sum(round(balance * 100)::HUGEINT) FILTER (represents), 0) AS BIGINT) AS balance_cents
FROM members GROUP BY cluster_id
