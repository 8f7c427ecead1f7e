WITH counted AS (
    SELECT column_name,
           count(DISTINCT value) FILTER (NOT is_measurement OR value NOT LIKE '%nan') AS n_distinct
    FROM text_cells WHERE side = 'reference' GROUP BY ALL
    UNION ALL SELECT 'specimen_id', count(DISTINCT specimen_id) FROM specimens
)
SELECT column_name, column_no, n_distinct,
       CASE WHEN column_name = 'specimen_id' THEN 'index'
            WHEN column_name = 'measured_at' THEN 'datetime'
            WHEN column_name = 'target' THEN 'label'
            WHEN column_name = 'site_id' THEN 'categorical'
            WHEN column_type = 'DOUBLE' THEN 'numeric'
            WHEN n_distinct <= 100 THEN 'categorical' ELSE 'text' END AS role,
       role IN ('numeric', 'categorical') AS is_feature
FROM counted
JOIN (SELECT *, row_number() OVER ()::INT AS column_no FROM column_types) USING (column_name)
