SELECT name AS experiment, run_id, make_timestamptz(start_time * 1000) AS started_at,
       make_timestamptz(end_time * 1000) AS ended_at, params.*, tags.*, metric, step,
       make_timestamptz(logged_time * 1000) AS logged_at, value
FROM (SELECT DISTINCT * FROM run_metrics)
JOIN runs USING (run_id) LEFT JOIN experiments USING (experiment_id)
