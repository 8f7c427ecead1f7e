SELECT max(t.last_train) AS last_train, min(measured_at) AS first_test, count(*) AS n_test,
       count(*) FILTER (measured_at < t.last_train) AS n_before, n_before / n_test AS share,
       if(n_before > 0, 'fail', 'pass') AS status
FROM (SELECT *, (SELECT max(measured_at) FROM specimens) AS last_train FROM holdout) t
