WITH answers AS (
    SELECT model_id, row_id, predicted, predicted = target AS hit
    FROM predictions JOIN labels_in_force USING (row_id)
    WHERE split IN ('test', 'live') AND predicted IS NOT NULL AND target IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_id, row_id ORDER BY scored_at DESC, prediction_id DESC
    ) = 1
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
       count(*) FILTER (a.predicted <> b.predicted) AS n_disagree,
       count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a,
       count(*) FILTER (b.hit AND NOT a.hit) AS n_only_b,
       avg(a.hit::INT) AS accuracy_a, avg(b.hit::INT) AS accuracy_b
FROM answers a JOIN answers b ON a.row_id = b.row_id AND a.model_id < b.model_id GROUP BY ALL
