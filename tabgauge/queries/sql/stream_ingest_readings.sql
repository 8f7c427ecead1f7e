SELECT DISTINCT reading_id,
       CASE WHEN measured_at IS NULL THEN 'no_time'
            WHEN isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
                 AND isfinite(petal_length_cm) AND isfinite(petal_width_cm) THEN 'accepted'
            ELSE 'incomplete' END AS status,
       site_id, measured_at, received_at, sepal_length_cm, sepal_width_cm, petal_length_cm,
       petal_width_cm, target
FROM readings
