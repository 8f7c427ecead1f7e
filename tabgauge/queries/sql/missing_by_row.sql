SELECT side, pattern, n_missing, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS share
FROM (
    SELECT side, count(*) FILTER (is_missing)::INT AS n_missing,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '')
               AS pattern
    FROM text_cells WHERE side <> 'holdout' GROUP BY side, row_no
)
GROUP BY side, pattern, n_missing
