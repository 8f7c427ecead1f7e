SELECT side, column_name, count(value) AS n,
       count(*) FILTER (raw IS NULL OR isnan(raw)) AS n_missing,
       count(*) FILTER (isinf(raw)) AS n_infinite, count(DISTINCT value) AS n_distinct,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
       first(value ORDER BY ties DESC, value) AS top_value,
       nullif(max(ties), 0) / count(*) AS top_share
FROM (
    SELECT *, count(value) OVER (PARTITION BY side, column_name, value) AS ties
    FROM measurement_cells WHERE side <> 'holdout'
)
GROUP BY ALL
