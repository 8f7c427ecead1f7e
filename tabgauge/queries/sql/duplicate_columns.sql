SELECT side, column_a, column_b, count(*) FILTER (text_a IS NOT DISTINCT FROM text_b) AS n_equal,
       n_equal / count(*) AS share,
       CASE WHEN n_equal = count(*) THEN 'duplicate' WHEN share >= 0.95 THEN 'almost_duplicate'
            ELSE 'different' END AS verdict
FROM paired_cells
JOIN column_types a ON a.column_name = column_a JOIN column_types b ON b.column_name = column_b
WHERE a.column_type = b.column_type GROUP BY side, column_a, column_b
