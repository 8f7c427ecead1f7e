SELECT measured_day, column_name, count(*) AS n_rows, n_rows - count(value) AS n_missing,
       n_missing / n_rows AS share, ref_share, share - ref_share > 0.05 AS alert
FROM measurement_cells
JOIN (
    SELECT column_name, count(*) FILTER (value IS NULL) / count(*) AS ref_share
    FROM measurement_cells WHERE side = 'reference' GROUP BY ALL
) USING (column_name)
WHERE side = 'current' AND measured_day IS NOT NULL GROUP BY measured_day, column_name, ref_share
