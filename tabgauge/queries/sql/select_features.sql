SELECT specimen_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
       instrument, habitat, colour, in_bloom
FROM specimens
