WITH texts AS (
    SELECT side, id, column_name, value, is_category, column_type = 'VARCHAR' AS is_text,
           lower(regexp_replace(value, '[^\p{L}\p{N}]', '', 'g')) AS letters,
           coalesce(nullif(letters, ''), value) AS base,
           regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AS is_number,
           2 * sum(is_number::INT) OVER whole <= count(*) OVER whole AS numbers_are_rarer,
           quantile_cont(length(value), 0.03::DOUBLE) OVER whole AS a,
           quantile_cont(length(value), 0.97::DOUBLE) OVER whole AS b
    FROM text_cells WHERE value IS NOT NULL AND side <> 'current'
    WINDOW whole AS (PARTITION BY side, column_name)
),
usual AS (
    SELECT column_name, base_form AS base, first(spelling ORDER BY n_rows DESC, spelling) AS usual
    FROM spellings WHERE side = 'reference' GROUP BY ALL
),
known AS (SELECT DISTINCT column_name, value, true AS is_known FROM texts WHERE side = 'reference'),
flags AS (
    SELECT side, id, column_name, unnest(if(side = 'reference', [
        if(is_text AND value <> '' AND letters = '', 'special_characters', NULL),
        if(value = '' OR letters IN ('none', 'null', 'nan', 'na'), 'mixed_nulls', NULL),
        if(is_text AND is_number = numbers_are_rarer, 'mixed_types', NULL),
        if(value <> usual, 'string_variants', NULL),
        if(column_name IN ('plot_code', 'note') AND length(value)
           NOT BETWEEN a - 4 * (b - a) - 1e-9 AND b + 4 * (b - a) + 1e-9,
           'string_length_outliers', NULL)
    ], [
        if(is_category AND is_known IS NULL, 'new_categories', NULL),
        if(usual IS NOT NULL AND is_known IS NULL, 'new_string_variants', NULL)
    ])) AS check_name
    FROM texts LEFT JOIN usual USING (column_name, base) LEFT JOIN known USING (column_name, value)
    UNION ALL
    SELECT 'reference', specimen_id, '', unnest([
        if(count(*) OVER (
            PARTITION BY site_id, measured_at, sepal_length_cm, sepal_width_cm, petal_length_cm,
                         petal_width_cm, instrument, habitat, colour, colour_review, in_bloom,
                         plot_code, unit, legacy_code, note, target
        ) > 1, 'duplicate_rows', NULL),
        if(target IS NOT NULL AND count(DISTINCT target) OVER (
            PARTITION BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
                         instrument, habitat, colour, in_bloom
        ) > 1, 'conflicting_labels', NULL)
    ])
    FROM specimens
    UNION ALL
    SELECT 'holdout', specimen_id, '', unnest([
        if(target IS NOT NULL AND NOT EXISTS (FROM specimens s WHERE s.target = h.target),
           'new_labels', NULL),
        if(measured_at IN (SELECT measured_at FROM specimens), 'date_duplicates', NULL),
        if(measured_at < (SELECT max(measured_at) FROM specimens), 'date_overlap', NULL),
        if(specimen_id IN (SELECT specimen_id FROM specimens), 'index_leakage', NULL),
        if(EXISTS (
            FROM specimens s
            WHERE row(s.sepal_length_cm, s.sepal_width_cm, s.petal_length_cm, s.petal_width_cm,
                      s.instrument, s.habitat, s.colour, s.in_bloom, s.target)
            IS NOT DISTINCT FROM
                  row(h.sepal_length_cm, h.sepal_width_cm, h.petal_length_cm, h.petal_width_cm,
                      h.instrument, h.habitat, h.colour, h.in_bloom, h.target)
        ), 'row_leakage', NULL)
    ])
    FROM holdout h
)
SELECT check_name, column_name, id AS specimen_id,
       if(side = 'reference', 'specimens', 'holdout') AS table_name, count(*) AS n_rows
FROM flags WHERE check_name IS NOT NULL GROUP BY ALL
