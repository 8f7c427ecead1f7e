WITH moments AS (
    SELECT site_id, column_name AS feature, count(value) FILTER (side = 'current') AS n_cur,
           avg(value) FILTER (side = 'current') AS cur_mean,
           stddev_samp(value) FILTER (side = 'current') AS cur_std,
           avg(value) FILTER (side = 'reference') AS ref_mean,
           (cur_mean - ref_mean) / nullif(ref_mean, 0) * 100 AS change
    FROM measurement_cells WHERE site_id IS NOT NULL GROUP BY site_id, column_name
)
SELECT * EXCLUDE (change), if(abs(change) < 1e-6, 0, change) AS mean_change_pct
FROM moments WHERE n_cur > 0
