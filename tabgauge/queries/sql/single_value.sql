SELECT column_name,
       count(DISTINCT value) FILTER (NOT is_measurement OR value NOT LIKE '%nan') AS n_distinct,
       if(n_distinct > 1, 'pass', 'fail') AS status
FROM text_cells WHERE side = 'reference' GROUP BY column_name
