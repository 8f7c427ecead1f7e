WITH by_row AS (
    SELECT side, count(*) AS n_rows, max(n_cells) AS n_columns,
           sum(n_missing)::BIGINT AS n_missing_cells,
           count(*) FILTER (n_missing = n_cells) AS n_empty_rows,
           n_rows - count(DISTINCT content) AS n_duplicate_rows
    FROM (
        SELECT side, count(*) AS n_cells, count(*) FILTER (is_missing) AS n_missing,
               list(value ORDER BY column_name) AS content
        FROM text_cells GROUP BY side, row_no
    )
    GROUP BY side
),
by_column AS (
    SELECT side, count(*) AS n_values, max(n) / sum(n) AS top_share
    FROM (
        SELECT side, column_name, value, count(*) AS n
        FROM text_cells WHERE NOT is_missing GROUP BY ALL
    )
    GROUP BY side, column_name
)
SELECT side, n_rows, n_columns, n_missing_cells, n_empty_rows,
       max(n_columns) - count(n_values) AS n_empty_columns, n_duplicate_rows,
       count(*) FILTER (n_values = 1) AS n_constant_columns,
       count(*) FILTER (top_share >= 0.95) AS n_almost_constant_columns
FROM by_row LEFT JOIN by_column USING (side) WHERE side <> 'holdout' GROUP BY ALL
