WITH setups AS (SELECT run_id, tags.dataset, params.* FROM runs WHERE status = 3)
SELECT s.* EXCLUDE (run_id), metric, count(*) AS n_runs, min(value) AS min_value,
       max(value) AS max_value, min(value) = max(value) AS reproducible
FROM (SELECT * FROM setups WHERE COLUMNS(*) IS NOT NULL) s JOIN final_points USING (run_id)
WHERE isfinite(value) GROUP BY ALL HAVING n_runs > 1
