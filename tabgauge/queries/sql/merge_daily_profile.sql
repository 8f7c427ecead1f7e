SELECT measured_day, column_name, count(*) AS n_rows, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM measurement_cells WHERE side = 'current' AND measured_day IS NOT NULL GROUP BY ALL
