WITH counts AS (
    SELECT target, count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'holdout') AS b,
           sum(a) OVER () AS n_train, sum(b) OVER () AS n_test, n_train + n_test AS n
    FROM all_rows WHERE side <> 'current' AND target IS NOT NULL GROUP BY target
),
pooled AS (
    SELECT n_train, n_test, n, sum(a + b) / n AS share,
           (sum(a) - share * n_train) ^ 2 / (share * n_train)
               + (sum(b) - share * n_test) ^ 2 / (share * n_test) AS chi2
    FROM counts GROUP BY n_train, n_test, n, if(100 * (a + b) >= n, target, NULL)
),
scores AS (
    SELECT n_train, n_test, count(*) - 1 AS dof,
           least(dof - dof * dof / (n - 1), 1 - 1 / (n - 1)) AS divisor,
           if(divisor > 0, sqrt(greatest(0, sum(chi2) / n - dof / (n - 1)) / divisor), 0) AS v
    FROM pooled GROUP BY n_train, n_test, n
)
SELECT n_train::BIGINT AS n_train, n_test::BIGINT AS n_test, dof + 1 AS n_categories,
       if(n_train > 0 AND n_test > 0, v, NULL) AS score,
       CASE WHEN score < 0.15 THEN 'pass' WHEN score >= 0.15 THEN 'fail' ELSE 'skipped' END AS status
FROM scores
