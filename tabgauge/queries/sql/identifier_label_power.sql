SELECT column_name, coalesce(n_used, 0) AS n, if(s.pps > 1e-9, s.pps, 0) AS pps,
       if(s.pps > 1e-9, 'fail', 'pass') AS status
FROM column_types LEFT JOIN predictor_scores s USING (column_name)
WHERE column_name IN ('specimen_id', 'measured_at')
