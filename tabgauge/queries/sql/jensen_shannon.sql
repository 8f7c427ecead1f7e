SELECT column_name, n_ref, n_cur, n_values, jensen_shannon AS distance,
       coalesce(jensen_shannon >= 0.1, false) AS drifted
FROM drift_tests JOIN column_types USING (column_name)
WHERE site_id IS NULL AND (is_category OR column_name IN ('site_id', 'plot_code', 'target'))
