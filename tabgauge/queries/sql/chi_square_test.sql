SELECT column_name, n_ref, n_cur, n_new_values, if(comparable, n_values - 1, NULL) AS dof,
       chi2 AS statistic, if(chi_square_p < 1e-9, 0, chi_square_p) AS p_value,
       coalesce(p_value < 0.05, false) AS drifted
FROM drift_tests JOIN column_types USING (column_name)
WHERE site_id IS NULL AND (is_category OR column_name = 'target')
