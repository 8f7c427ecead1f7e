SELECT column_name, method, n_ref, n_cur, score, drifted
FROM drift_verdicts JOIN column_types USING (column_name)
WHERE site_id IS NULL AND (is_measurement OR is_category OR column_name = 'target')
