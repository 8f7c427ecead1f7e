SELECT column_name,
       count(*) FILTER (
           regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
       ) AS n_numeric,
       count(value) - n_numeric AS n_text,
       least(n_numeric, n_text) / nullif(count(value), 0) AS rare_share,
       if(rare_share > 0.01 AND rare_share < 0.1, 'warn', 'pass') AS status
FROM text_cells WHERE side = 'reference' AND column_type = 'VARCHAR' GROUP BY column_name
