WITH good_files AS (
    SELECT DISTINCT file_name, true AS good FROM delivered_fields
    WHERE line_no = 1 AND fields = ['sepal length (cm)', 'sepal width (cm)',
                                    'petal length (cm)', 'petal width (cm)', 'target']
),
judged AS (
    SELECT line_id, [if(f IN ('', 'NA', 'NaN'), NULL, f) FOR f IN fields] AS given,
           CASE WHEN good IS NULL THEN 'bad_header'
                WHEN len(fields) <> 5 THEN 'bad_field_count'
                WHEN NOT regexp_full_match(given[5], '[+-]?[0-9]{1,18}(\.0)?') OR list_contains(
                    [regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     FOR f IN given[1:4]], false
                ) THEN 'bad_value'
                ELSE 'ok' END AS status,
           if(status = 'ok', given, NULL) AS loaded
    FROM delivered_fields LEFT JOIN good_files USING (file_name) WHERE line_no <> 1 AND line <> ''
)
SELECT line_id, status, loaded[1]::DOUBLE AS sepal_length_cm, loaded[2]::DOUBLE AS sepal_width_cm,
       loaded[3]::DOUBLE AS petal_length_cm, loaded[4]::DOUBLE AS petal_width_cm,
       split_part(loaded[5], '.', 1)::BIGINT AS target
FROM judged
