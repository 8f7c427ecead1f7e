SELECT *, n_test / nullif(n_train, 0) AS ratio, if(ratio > 0.01, 'pass', 'fail') AS status
FROM (SELECT (SELECT count(*) FROM specimens) AS n_train, (SELECT count(*) FROM holdout) AS n_test)
