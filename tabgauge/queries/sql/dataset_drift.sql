SELECT count(*) AS n_columns, count(*) FILTER (drifted) AS n_drifted,
       n_drifted / n_columns AS drift_share, drift_share >= 0.5 AS dataset_drift
FROM drift_verdicts JOIN column_types USING (column_name)
WHERE site_id IS NULL AND (is_measurement OR is_category OR column_name = 'target')
