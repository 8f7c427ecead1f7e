SELECT side, column_name, count(*) - count(value) AS n_null,
       count(*) FILTER (is_measurement AND value LIKE '%nan') AS n_nan,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (is_measurement AND value LIKE '%inf') AS n_infinite,
       count(*) FILTER (is_missing) AS n_missing, n_missing / count(*) AS share
FROM text_cells WHERE side <> 'holdout' GROUP BY side, column_name
