WITH unseen AS (
    SELECT column_name, value, count(*) AS n FROM text_cells
    WHERE side <> 'current' AND value IS NOT NULL
    GROUP BY ALL HAVING bool_and(side = 'holdout')
)
SELECT column_name, count(value) AS n_new_values, coalesce(sum(n), 0)::BIGINT AS n_new_rows,
       n_new_rows / (SELECT count(*) FROM holdout) AS share,
       first(value ORDER BY n DESC, value) AS top_new_value,
       if(n_new_rows > 0, 'fail', 'pass') AS status
FROM column_types LEFT JOIN unseen USING (column_name) WHERE is_category GROUP BY column_name
