WITH tested AS (
    SELECT site AS site_id, column_name FROM text_cells
    WHERE site IS NOT NULL AND (is_measurement OR is_category OR column_name = 'target')
    GROUP BY ALL HAVING bool_or(side = 'reference') AND bool_or(side = 'current')
)
SELECT site_id, column_name, coalesce(method, 'none') AS method, coalesce(n_ref, 0) AS n_ref,
       coalesce(n_cur, 0) AS n_cur, score, coalesce(drifted, false) AS drifted
FROM tested LEFT JOIN drift_verdicts USING (site_id, column_name)
