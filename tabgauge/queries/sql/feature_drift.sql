WITH counts AS (
    SELECT column_name, is_measurement, number, if(is_category, value, NULL) AS category,
           count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'holdout') AS b
    FROM text_cells
    WHERE side <> 'current' AND (number IS NOT NULL OR (is_category AND value IS NOT NULL))
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(a) OVER own AS n_train, sum(b) OVER own AS n_test, n_train + n_test AS n,
           abs(sum(a) OVER (own ORDER BY number) / n_train
               - sum(b) OVER (own ORDER BY number) / n_test) AS gap
    FROM counts WINDOW own AS (PARTITION BY column_name)
),
pooled AS (
    SELECT column_name, n_train, n_test, n, sum(a + b) / n AS share, max(gap) AS gap,
           (sum(a) - share * n_train) ^ 2 / (share * n_train)
               + (sum(b) - share * n_test) ^ 2 / (share * n_test) AS chi2
    FROM shares GROUP BY column_name, n_train, n_test, n, if(100 * (a + b) >= n, category, NULL)
),
scores AS (
    SELECT column_name, n_train, n_test, max(gap) AS ks, count(*) - 1 AS dof,
           least(dof - dof * dof / (n - 1), 1 - 1 / (n - 1)) AS divisor,
           if(divisor > 0, sqrt(greatest(0, sum(chi2) / n - dof / (n - 1)) / divisor), 0) AS v
    FROM pooled GROUP BY column_name, n_train, n_test, n
)
SELECT column_name, if(is_measurement, 'ks', 'cramers_v') AS method,
       coalesce(s.n_train, 0)::BIGINT AS n_train, coalesce(s.n_test, 0)::BIGINT AS n_test,
       if(s.n_train > 0 AND s.n_test > 0, if(is_measurement, ks, v), NULL) AS score,
       CASE WHEN score < 0.2 THEN 'pass' WHEN score >= 0.2 THEN 'fail' ELSE 'skipped' END AS status
FROM column_types LEFT JOIN scores s USING (column_name) WHERE is_measurement OR is_category
