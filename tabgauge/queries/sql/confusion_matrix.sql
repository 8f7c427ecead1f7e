SELECT *, n / sum(n) OVER (PARTITION BY model_id, split, target) AS share_of_target,
       n / sum(n) OVER (PARTITION BY model_id, split, predicted) AS share_of_predicted
FROM (SELECT *, count(*) AS n FROM judged_predictions GROUP BY ALL)
