SELECT min(specimen_id) AS first_id, count(*) AS n_rows, count(DISTINCT target) AS n_labels,
       sum(count(*)) OVER () / (SELECT count(target) FROM specimens) AS conflict_share,
       'fail' AS status
FROM specimens WHERE target IS NOT NULL
GROUP BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
         instrument, habitat, colour, in_bloom
HAVING n_labels > 1
