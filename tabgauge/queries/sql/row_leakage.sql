WITH groups AS (
    SELECT count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'holdout') AS b
    FROM all_rows
    GROUP BY target, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
             instrument, habitat, colour, in_bloom
)
SELECT sum(b)::BIGINT AS n_test, sum(if(a > 0, b, 0))::BIGINT AS n_leaked,
       sum(if(b > 0, a, 0))::BIGINT AS n_train_matched, n_leaked / n_test AS share,
       if(share > 0.05, 'fail', 'pass') AS status
FROM groups
