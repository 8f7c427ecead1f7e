SELECT column_name,
       CASE WHEN value IS NULL THEN 'null' WHEN is_measurement THEN 'nan' ELSE 'text' END AS kind,
       if(value IS NULL OR is_measurement, '', value) AS spelling, count(*) AS n_rows,
       count(*) OVER (PARTITION BY column_name) AS n_spellings,
       if(n_spellings > 1, 'fail', 'pass') AS status
FROM text_cells
WHERE side = 'reference'
  AND (value IS NULL OR value = ''
       OR lower(regexp_replace(value, '[^\p{L}\p{N}]', '', 'g')) IN ('none', 'null', 'nan', 'na'))
GROUP BY 1, 2, 3
