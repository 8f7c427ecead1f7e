SELECT column_name, n_ref, n_cur, ks AS statistic, if(ks_p < 1e-9, 0, ks_p) AS p_value,
       coalesce(p_value <= 0.05, false) AS drifted
FROM drift_tests JOIN column_types USING (column_name) WHERE site_id IS NULL AND is_measurement
