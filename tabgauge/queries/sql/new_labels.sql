SELECT target, count(*) AS n_rows, n_rows / (SELECT count(target) FROM holdout) AS share,
       'fail' AS status
FROM holdout ANTI JOIN specimens USING (target) WHERE target IS NOT NULL GROUP BY target
