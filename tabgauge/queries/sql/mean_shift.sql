SELECT column_name AS feature, count(a) AS n_ref, count(b) AS n_cur,
       avg(a) AS ref_mean, avg(b) AS cur_mean,
       (cur_mean - ref_mean) / nullif(ref_mean, 0) * 100 AS mean_change_pct,
       stddev_samp(a) AS ref_std, stddev_samp(b) AS cur_std
FROM (
    SELECT *, if(side = 'reference', value, NULL) AS a, if(side = 'current', value, NULL) AS b
    FROM measurement_cells
)
GROUP BY column_name
