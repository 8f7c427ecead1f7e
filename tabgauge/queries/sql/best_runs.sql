SELECT experiment_id,
       row_number() OVER (PARTITION BY experiment_id ORDER BY value DESC, start_time, run_id)::INT
           AS place,
       name AS experiment, run_id, value AS f1_score, params.n_estimators, params.max_depth
FROM runs JOIN experiments USING (experiment_id) JOIN final_points USING (run_id)
WHERE status = 3 AND runs.lifecycle_stage = 'active' AND experiments.lifecycle_stage = 'active'
  AND metric = 'f1_score' AND isfinite(value)
QUALIFY place <= 3
