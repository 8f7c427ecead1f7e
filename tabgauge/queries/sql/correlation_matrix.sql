SELECT side, column_a, column_b, coalesce(n, 0) AS n, pearson, spearman
FROM (SELECT DISTINCT side, column_a, column_b FROM paired_cells)
LEFT JOIN correlations USING (side, column_a, column_b)
WHERE column_a LIKE '%cm' AND column_b LIKE '%cm'
