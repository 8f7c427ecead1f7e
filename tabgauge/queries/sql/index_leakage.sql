SELECT count(*) AS n_test, count(*) FILTER (leaked) AS n_leaked,
       count(DISTINCT specimen_id) FILTER (leaked) AS n_ids, n_leaked / n_test AS share,
       if(n_leaked > 0, 'fail', 'pass') AS status
FROM (SELECT *, specimen_id IN (SELECT specimen_id FROM specimens) AS leaked FROM holdout)
