SELECT column_name, n_ref, n_cur, distance, ref_std, distance / greatest(ref_std, 0.001) AS score,
       coalesce(score >= 0.1, false) AS drifted
FROM drift_tests JOIN column_types USING (column_name) WHERE site_id IS NULL AND is_measurement
