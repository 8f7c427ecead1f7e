SELECT model_id, split, count(*) AS n, avg(hit) AS accuracy,
       avg(hit * n_true / n_predicted) AS weighted_precision, avg(hit) AS weighted_recall,
       avg(hit * 2 * n_true / (n_true + n_predicted)) AS weighted_f1
FROM (
    SELECT *, (target = predicted)::INT AS hit,
           count(*) OVER (PARTITION BY model_id, split, target) AS n_true,
           count(*) OVER (PARTITION BY model_id, split, predicted) AS n_predicted
    FROM judged_predictions
)
GROUP BY ALL
