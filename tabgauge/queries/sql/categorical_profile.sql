SELECT side, column_name, count(value) AS n, count(*) - n AS n_null,
       count(DISTINCT value) AS n_distinct,
       count(DISTINCT value) FILTER (here = anywhere) AS n_only_here,
       first(value ORDER BY here DESC, value) AS top_value,
       nullif(max(here), 0) / count(*) AS top_share
FROM (
    SELECT *, count(value) OVER (PARTITION BY side, column_name, value) AS here,
           count(value) OVER (PARTITION BY column_name, value) AS anywhere
    FROM text_cells
    WHERE side <> 'holdout' AND (is_category OR column_name IN ('site_id', 'plot_code', 'target'))
)
GROUP BY side, column_name
