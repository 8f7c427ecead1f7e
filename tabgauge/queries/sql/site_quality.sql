WITH fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM measurement_cells WHERE side = 'reference' GROUP BY column_name
),
known AS (SELECT column_name, spelling AS value, n_rows FROM spellings WHERE side = 'reference'),
faults AS (
    SELECT site AS site_id, bool_or(is_measurement AND number IS NULL) AS incomplete,
           bool_or(coalesce(number NOT BETWEEN low AND high, false)) AS outlying,
           bool_or(column_name IN ('instrument', 'habitat', 'colour')
                   AND value IS NOT NULL AND n_rows IS NULL) AS unknown_value
    FROM text_cells LEFT JOIN fences USING (column_name) LEFT JOIN known USING (column_name, value)
    WHERE side = 'current' GROUP BY site, row_no
)
SELECT site_id, count(*) AS n_rows, count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (outlying) AS n_outlying, count(*) FILTER (unknown_value) AS n_unknown,
       avg((NOT (incomplete OR outlying OR unknown_value))::INT) AS clean_share
FROM faults GROUP BY site_id
