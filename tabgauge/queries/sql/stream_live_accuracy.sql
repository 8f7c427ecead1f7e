SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_day, count(*) AS n_predictions,
       count(target) AS n_labelled, count(*) FILTER (predicted = target) AS n_correct,
       n_correct / nullif(n_labelled, 0) AS accuracy
FROM (SELECT DISTINCT * FROM predictions) LEFT JOIN labels_in_force USING (row_id)
WHERE split = 'live' AND predicted IS NOT NULL GROUP BY model_id, scored_day
