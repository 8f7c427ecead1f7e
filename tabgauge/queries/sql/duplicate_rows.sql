WITH groups AS (
    SELECT * EXCLUDE (specimen_id),
           min(specimen_id) AS first_id, max(specimen_id) AS last_id, count(*) AS n_rows
    FROM specimens GROUP BY ALL
)
SELECT first_id, last_id, n_rows, sum(n_rows - 1) OVER () / sum(n_rows) OVER () AS duplicate_share,
       if(duplicate_share > 0.05, 'warn', 'pass') AS status
FROM groups QUALIFY n_rows > 1
