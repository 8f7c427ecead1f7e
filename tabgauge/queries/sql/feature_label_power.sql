SELECT column_name, coalesce(n_used, 0) AS n, coalesce(s.pps, 0) AS pps,
       if(s.pps >= 0.8, 'fail', 'pass') AS status
FROM column_types
LEFT JOIN (SELECT * FROM predictor_scores WHERE side = 'reference') s USING (column_name)
WHERE is_measurement OR is_category
