SELECT column_name AS feature, count(a) AS n_ref, count(b) AS n_cur,
       avg(a) AS ref_mean, avg(b) AS cur_mean,
       (cur_mean - ref_mean) / nullif(ref_mean, 0) * 100 AS mean_change_pct,
       stddev_samp(a) AS ref_std, stddev_samp(b) AS cur_std
FROM (
    SELECT column_name,
           row_number() OVER (own ORDER BY id) <= floor(count(*) OVER own * 0.7::DOUBLE) AS older,
           if(older, value, NULL) AS a, if(older, NULL, value) AS b
    FROM measurement_cells WHERE side = 'reference' WINDOW own AS (PARTITION BY column_name)
)
GROUP BY column_name
