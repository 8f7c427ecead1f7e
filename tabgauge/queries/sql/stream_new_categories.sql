SELECT column_name, value, count(*) AS n_rows, min(arrived) AS first_seen, max(arrived) AS last_seen,
       first(id ORDER BY arrived, id) AS first_reading_id
FROM text_cells
WHERE side <> 'holdout' AND value IS NOT NULL
  AND column_name IN ('instrument', 'habitat', 'colour', 'target')
GROUP BY ALL HAVING bool_and(side = 'current')
