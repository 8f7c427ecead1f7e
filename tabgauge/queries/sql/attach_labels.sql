SELECT row_id, features[1] AS sepal_length_cm, features[2] AS sepal_width_cm,
       features[3] AS petal_length_cm, features[4] AS petal_width_cm, target
FROM feature_vectors LEFT JOIN labels_in_force USING (row_id)
