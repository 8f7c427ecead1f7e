WITH counted AS (
    SELECT side, column_name, count(*) AS n, count(*) FILTER (is_missing) AS n_missing,
           count(if(is_measurement, number::VARCHAR, value)) AS n_usable
    FROM text_cells WHERE side <> 'holdout'
    GROUP BY side, column_name, number, if(is_measurement, NULL, value)
),
patterns AS (
    SELECT DISTINCT side, list(column_name ORDER BY column_name) AS names
    FROM text_cells WHERE is_missing GROUP BY side, row_no
),
twins AS (
    SELECT side, column_a, column_b FROM paired_cells
    JOIN column_types a ON a.column_name = column_a JOIN column_types b ON b.column_name = column_b
    WHERE a.column_type = b.column_type
    GROUP BY ALL HAVING avg((text_a IS NOT DISTINCT FROM text_b)::INT) >= 0.95
),
discrete AS (
    SELECT column_name FROM column_types WHERE is_category OR column_name IN ('site_id', 'target')
),
cells AS (
    SELECT side, column_a, column_b, text_a, text_b,
           count(*) ^ 2 / sum(count(*)) OVER (PARTITION BY side, column_a, column_b, text_a)
                        / sum(count(*)) OVER (PARTITION BY side, column_a, column_b, text_b) AS term
    FROM paired_cells
    WHERE column_a IN (FROM discrete) AND column_b IN (FROM discrete)
      AND text_a || text_b IS NOT NULL
    GROUP BY side, column_a, column_b, text_a, text_b
),
associations AS (
    SELECT side, column_a, column_b, abs(spearman) AS strength FROM correlations
    UNION ALL
    SELECT side, column_a, column_b, sqrt(
        greatest(0, sum(term) - 1)
        / nullif(least(count(DISTINCT text_a), count(DISTINCT text_b)) - 1, 0)
    )
    FROM cells GROUP BY ALL
)
SELECT side, column_name, sum(n_missing)::BIGINT AS n_missing,
       count(nullif(n_usable, 0)) AS n_distinct, max(nullif(n_usable, 0)) / sum(n) AS top_share,
       (SELECT count(*) FROM patterns p WHERE p.side = c.side AND c.column_name IN names)
           AS n_patterns,
       (SELECT count(*) FROM twins t WHERE t.side = c.side AND c.column_name IN (column_a, column_b))
           AS n_twins,
       (SELECT max(strength) FROM associations a
        WHERE a.side = c.side AND c.column_name IN (column_a, column_b)) AS max_association
FROM counted c GROUP BY side, column_name
