WITH lengths AS (
    SELECT column_name, id AS specimen_id, length(value) AS n_chars,
           quantile_cont(n_chars, 0.03::DOUBLE) OVER (PARTITION BY column_name) AS a,
           quantile_cont(n_chars, 0.97::DOUBLE) OVER (PARTITION BY column_name) AS b
    FROM text_cells WHERE side = 'reference' AND column_name IN ('plot_code', 'note')
)
SELECT column_name, specimen_id, n_chars, a - 4 * (b - a) AS lower_bound,
       b + 4 * (b - a) AS upper_bound, 'warn' AS status
FROM lengths WHERE n_chars < lower_bound - 1e-9 OR n_chars > upper_bound + 1e-9
