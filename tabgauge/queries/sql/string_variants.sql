SELECT column_name, spelling, base_form, n_rows,
       count(*) OVER (PARTITION BY column_name, base_form) AS n_variants, 'warn' AS status
FROM spellings WHERE side = 'reference' QUALIFY n_variants > 1
