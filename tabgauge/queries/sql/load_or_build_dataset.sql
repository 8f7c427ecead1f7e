SELECT unnest([1, 2]) AS load_no, target, unnest(['built', 'saved']) AS origin, count(*) AS n_rows,
       count(*) FILTER (isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
                        AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)) AS n_complete
FROM specimens GROUP BY target
