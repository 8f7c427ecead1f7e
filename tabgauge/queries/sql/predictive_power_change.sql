SELECT column_name, coalesce(max(pps) FILTER (side = 'reference'), 0) AS train_pps,
       coalesce(max(pps) FILTER (side = 'holdout'), 0) AS test_pps,
       train_pps - test_pps AS difference,
       if(difference < 0.2 AND train_pps < 0.7, 'pass', 'fail') AS status
FROM column_types LEFT JOIN predictor_scores USING (column_name)
WHERE is_measurement OR is_category GROUP BY column_name
