SELECT count(*) AS n_test, count(*) FILTER (leaked) AS n_leaked,
       count(DISTINCT measured_at) FILTER (leaked) AS n_times, n_leaked / n_test AS share,
       if(n_leaked > 0, 'fail', 'pass') AS status
FROM (SELECT *, measured_at IN (SELECT measured_at FROM specimens) AS leaked FROM holdout)
