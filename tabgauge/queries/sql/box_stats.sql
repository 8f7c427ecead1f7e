WITH boxes AS (
    SELECT side, column_name, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM measurement_cells WHERE side <> 'holdout' GROUP BY side, column_name
)
SELECT side, column_name, n, mean, q1, median, q3,
       min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
       max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM measurement_cells JOIN boxes USING (side, column_name) GROUP BY ALL
