WITH shares AS (
    SELECT site_id, avg(in_bloom::INT) FILTER (side = 'reference') AS ref_share,
           avg(in_bloom::INT) FILTER (side = 'current') AS cur_share
    FROM all_rows GROUP BY site_id
)
SELECT site_id, n_ref, n_cur, ref_share, cur_share,
       if(n_values = 1, 0, sign(ref_share - cur_share) * sqrt(z_squared)) AS z,
       if(z_p < 1e-9, 0, z_p) AS p_value, p_value < 0.05 AS drifted
FROM drift_tests JOIN shares USING (site_id) WHERE column_name = 'in_bloom' AND comparable
