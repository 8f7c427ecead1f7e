SELECT column_name, method, n_ref, n_cur, score, drifted,
       avg(drifted::INT) OVER () AS drift_share, drift_share >= 0.5 AS dataset_drift
FROM drift_verdicts JOIN column_types USING (column_name)
WHERE site_id IS NULL AND (is_measurement OR is_category OR column_name = 'target')
