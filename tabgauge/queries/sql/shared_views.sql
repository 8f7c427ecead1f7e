-- Long forms of the tables, which are put in front of every other statement in this folder.
WITH all_rows AS NOT MATERIALIZED (
    SELECT 'reference' AS side, specimen_id AS id, * EXCLUDE (specimen_id) FROM specimens
    UNION ALL BY NAME
    SELECT 'holdout' AS side, specimen_id AS id, * EXCLUDE (specimen_id) FROM holdout
    UNION ALL BY NAME
    SELECT 'current' AS side, reading_id AS id, * EXCLUDE (reading_id) FROM readings
),
measurement_cells AS NOT MATERIALIZED (
    SELECT side, id, site_id, instrument, target, column_name, raw,
           CASE WHEN isfinite(raw) THEN raw END AS value,
           make_timestamp(epoch_us(measured_at))::DATE AS measured_day,
           date_trunc('week', measured_day)::DATE AS week_start
    FROM all_rows
    UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm)
    )
),
column_types AS (
    SELECT column_name, column_type,
           column_name LIKE '%\_cm' ESCAPE '\' AS is_measurement,
           column_name IN ('instrument', 'habitat', 'colour', 'in_bloom') AS is_category
    FROM (DESCRIBE specimens)
),
text_cells AS (
    SELECT side, row_no, id, site, label, arrived, column_name, value, column_type,
           is_measurement, is_category,
           CASE WHEN is_measurement AND isfinite(TRY_CAST(value AS DOUBLE))
                THEN value::DOUBLE END AS number,
           value IS NULL OR value = '' OR (is_measurement AND number IS NULL) AS is_missing
    FROM (
        SELECT side, row_number() OVER () AS row_no, id, site_id AS site, target AS label,
               received_at AS arrived, COLUMNS(* EXCLUDE (side, id, received_at))::VARCHAR
        FROM all_rows
    )
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (side, row_no, id, site, label, arrived)))
    )
    JOIN column_types USING (column_name)
),
spellings AS (
    SELECT side, column_name, value AS spelling, count(*) AS n_rows,
           coalesce(nullif(lower(regexp_replace(value, '[^\p{L}\p{N}]', '', 'g')), ''), value)
               AS base_form
    FROM text_cells
    WHERE column_type = 'VARCHAR' AND value IS NOT NULL
    GROUP BY side, column_name, value
),
predictor_bins AS (
    SELECT side, column_name, label, (id % 4 + 4) % 4 AS fold,
           CASE WHEN is_category THEN value
                ELSE (32 * (rank() OVER (own ORDER BY number) - 1) // count(*) OVER own)::VARCHAR
           END AS bin
    FROM text_cells
    WHERE side <> 'current' AND label IS NOT NULL
      AND (number IS NOT NULL OR (is_category AND value IS NOT NULL))
    WINDOW own AS (PARTITION BY side, column_name)
    UNION ALL
    SELECT 'reference', column_name, target, (id % 4 + 4) % 4,
           (32 * (rank() OVER (own ORDER BY value) - 1) // count(*) OVER own)::VARCHAR
    FROM (
        SELECT specimen_id AS id, target, specimen_id, epoch_us(measured_at) AS measured_at
        FROM specimens WHERE target IS NOT NULL
    )
    UNPIVOT (value FOR column_name IN (specimen_id, measured_at))
    WINDOW own AS (PARTITION BY column_name)
),
predictor_scores AS (
    WITH cells AS (SELECT *, count(*) AS n FROM predictor_bins GROUP BY ALL),
    classes AS (SELECT side, column_name, label, sum(n) AS n FROM cells GROUP BY ALL),
    overall AS (
        SELECT side, column_name, first(label ORDER BY n DESC, label) AS top
        FROM classes GROUP BY ALL
    ),
    votes AS (
        SELECT side, column_name, bin, held_out AS fold, label, sum(n) AS n
        FROM (SELECT *, unnest(range(4)) AS held_out FROM cells) AS c
        WHERE c.fold <> held_out GROUP BY ALL
    ),
    winners AS (
        SELECT side, column_name, bin, fold, first(label ORDER BY n DESC, label) AS winner
        FROM votes GROUP BY ALL
    ),
    guessed AS (
        SELECT side, column_name, coalesce(winner, top) AS label, sum(n) AS n_guessed,
               sum(n) FILTER (cells.label = coalesce(winner, top)) AS n_right
        FROM cells JOIN overall USING (side, column_name)
        LEFT JOIN winners USING (side, column_name, bin, fold)
        GROUP BY ALL
    )
    SELECT side, column_name, sum(n)::BIGINT AS n_used,
           sum(n * 2 * coalesce(n_right, 0) / (n + coalesce(n_guessed, 0))) / sum(n) AS f1,
           greatest(max(n) * 2 * max(n) / (max(n) + sum(n)) / sum(n), sum(n * n) / sum(n) ^ 2)
               AS base,
           CASE WHEN count(*) > 1 THEN greatest(0, (f1 - base) / (1 - base)) ELSE 0 END AS pps
    FROM classes LEFT JOIN guessed USING (side, column_name, label)
    GROUP BY side, column_name
),
-- The drift tests of every column, for each site and, with a null site_id, for all rows.
drift_tests AS (
    WITH counts AS (
        SELECT site AS site_id, column_name, column_type IN ('DOUBLE', 'BIGINT') AS is_numeric,
               TRY_CAST(value AS DOUBLE) AS x, if(is_measurement, NULL, value) AS category,
               count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'current') AS b
        FROM (
            SELECT * FROM text_cells WHERE site IS NOT NULL
            UNION ALL SELECT * REPLACE (NULL AS site) FROM text_cells
        )
        WHERE side <> 'holdout' AND value IS NOT NULL AND (number IS NOT NULL OR NOT is_measurement)
        GROUP BY 1, 2, 3, 4, 5
    ),
    shares AS (
        SELECT *, sum(b) OVER own AS all_b, a / sum(a) OVER own AS p, b / sum(b) OVER own AS q,
               abs(sum(a) OVER rising / sum(a) OVER own - sum(b) OVER rising / sum(b) OVER own)
                   AS gap,
               lead(x) OVER rising - x AS width,
               x - sum(a * x) OVER own / sum(a) OVER own AS deviation
        FROM counts
        WINDOW own AS (PARTITION BY site_id, column_name),
               rising AS (PARTITION BY site_id, column_name ORDER BY x)
    ),
    figures AS (
        SELECT site_id, column_name, is_numeric, sum(a)::BIGINT AS n_ref, sum(b)::BIGINT AS n_cur,
               n_ref > 0 AND n_cur > 0 AS comparable,
               count(*) AS n_values, count(*) FILTER (a = 0) AS n_new_values,
               if(comparable, max(gap), NULL) AS ks,
               if(comparable, coalesce(sum(gap * width), 0), NULL) AS distance,
               if(comparable, sqrt(sum(p * deviation ^ 2)), NULL) AS ref_std,
               if(comparable, sum(all_b * (q - p) ^ 2 / p) FILTER (a > 0), NULL) AS chi2,
               if(comparable, sqrt(greatest(0, sum(
                   if(a > 0, p * ln(2 * p / (p + q)), 0) + if(b > 0, q * ln(2 * q / (p + q)), 0)
               ) / 2)), NULL) AS jensen_shannon,
               min(a + b) / (n_ref + n_cur) AS pooled,
               max(p - q) ^ 2 / (pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur)) AS z_squared
        FROM shares GROUP BY site_id, column_name, is_numeric
    )
    SELECT *, ks * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS t, (n_values - 1) / 2 AS shape,
           if(t < 0.2, 1, 2 * list_sum([(-1) ^ (k - 1) * exp(-2 * k * k * t * t)
                                        FOR k IN range(1, 101)])) AS ks_p,
           CASE WHEN NOT comparable THEN NULL WHEN n_new_values > 0 THEN 0 WHEN chi2 = 0 THEN 1
                WHEN chi2 > 4 * shape + 200 THEN 0
                ELSE 1 - list_sum([exp((shape + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(shape + k + 1))
                                   FOR k IN range(400 + n_values)]) END AS chi_square_p,
           CASE WHEN NOT comparable OR n_values > 2 THEN NULL
                WHEN n_values = 1 OR z_squared = 0 THEN 1 WHEN z_squared > 200 THEN 0
                ELSE 1 - list_sum([exp((k + 0.5) * ln(z_squared / 2) - z_squared / 2 - lgamma(k + 1.5))
                                   FOR k IN range(400)]) END AS z_p
    FROM figures
),
drift_verdicts AS (
    SELECT site_id, column_name, n_ref, n_cur, is_numeric AND n_values > 5 AS continuous,
           CASE WHEN NOT comparable THEN 'none'
                WHEN n_ref > 1000 THEN if(continuous, 'wasserstein', 'jensenshannon')
                WHEN continuous THEN 'ks' WHEN n_values > 2 THEN 'chisquare' ELSE 'z' END AS method,
           CASE method WHEN 'ks' THEN ks_p WHEN 'chisquare' THEN chi_square_p WHEN 'z' THEN z_p
               END AS p,
           CASE method WHEN 'wasserstein' THEN distance / greatest(ref_std, 0.001)
                WHEN 'jensenshannon' THEN jensen_shannon ELSE if(p < 1e-9, 0, p) END AS score,
           coalesce(if(n_ref > 1000, score >= 0.1, score < 0.05), false) AS drifted
    FROM drift_tests
),
-- Every week's drift from the specimens (a null baseline_week) and from every earlier week.
week_scores AS (
    WITH counts AS (
        SELECT if(side = 'current', week_start, DATE '-infinity') AS period, column_name, value,
               count(*) / sum(count(*)) OVER (PARTITION BY period, column_name) AS share
        FROM measurement_cells
        WHERE side <> 'holdout' AND value IS NOT NULL AND period IS NOT NULL
        GROUP BY 1, 2, 3
    ),
    periods AS (
        SELECT period, column_name,
               sqrt(greatest(0, sum(share * value ^ 2) - sum(share * value) ^ 2)) AS std
        FROM counts GROUP BY ALL
    ),
    steps AS (
        SELECT b.period AS baseline, w.period AS week_start, b.column_name, b.std,
               abs(sum(if(c.period = b.period, share, -share)) OVER rising)
                   * (lead(value) OVER rising - value) AS area
        FROM periods b JOIN periods w ON b.column_name = w.column_name AND b.period < w.period
        JOIN counts c ON c.column_name = b.column_name AND c.period IN (b.period, w.period)
        WINDOW rising AS (PARTITION BY b.period, w.period, b.column_name ORDER BY value)
    )
    SELECT nullif(baseline, DATE '-infinity') AS baseline_week, week_start, column_name,
           coalesce(sum(area), 0) / greatest(max(std), 0.001) AS score
    FROM steps GROUP BY ALL
),
paired_cells AS (
    SELECT side, a.column_name AS column_a, b.column_name AS column_b,
           a.value AS text_a, b.value AS text_b, a.number AS x, b.number AS y
    FROM text_cells a JOIN text_cells b USING (side, row_no)
    WHERE side <> 'holdout' AND a.column_name < b.column_name
),
correlations AS (
    SELECT side, column_a, column_b, count(*) AS n,
           min(x) < max(x) AND min(y) < max(y) AS varies,
           if(varies, corr(x, y), NULL) AS pearson, if(varies, corr(rank_x, rank_y), NULL) AS spearman
    FROM (
        SELECT *, (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS rank_x,
                  (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS rank_y
        FROM paired_cells WHERE x IS NOT NULL AND y IS NOT NULL
        WINDOW pair AS (PARTITION BY side, column_a, column_b)
    )
    GROUP BY side, column_a, column_b
),
delivered_fields AS (
    SELECT *, [regexp_replace(trim(f, ' '), '(?s)^"(.*)"$', '\1') FOR f IN string_split(line, ',')]
               AS fields
    FROM csv_lines
),
labels_in_force AS (
    SELECT * FROM row_labels
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labelled_at DESC, label_id DESC) = 1
),
judged_predictions AS (
    SELECT model_id, split, target, predicted
    FROM (SELECT DISTINCT * FROM predictions) JOIN labels_in_force USING (row_id)
    WHERE split IS NOT NULL AND predicted IS NOT NULL AND target IS NOT NULL
),
final_points AS (
    SELECT * FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric ORDER BY step DESC, logged_time DESC, value DESC
    ) = 1
),
logged_checks AS (
    SELECT report_id, suite, check_name, min(if(priority IN (1, 2), priority, 3)) AS priority
    FROM check_log GROUP BY ALL
)
