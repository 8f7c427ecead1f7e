WITH discrete AS (
    SELECT column_name FROM column_types WHERE is_category OR column_name IN ('site_id', 'target')
),
cells AS (
    SELECT side, column_a, column_b, text_a, text_b, count(text_a || text_b) AS observed
    FROM paired_cells WHERE column_a IN (FROM discrete) AND column_b IN (FROM discrete)
    GROUP BY ALL
),
margins AS (
    SELECT *, sum(observed) OVER (PARTITION BY side, column_a, column_b, text_a) AS with_a,
           sum(observed) OVER (PARTITION BY side, column_a, column_b, text_b) AS with_b
    FROM cells
)
SELECT side, column_a, column_b, sum(observed)::BIGINT AS n,
       count(DISTINCT text_a) FILTER (observed > 0) AS n_a,
       count(DISTINCT text_b) FILTER (observed > 0) AS n_b,
       if(least(n_a, n_b) > 1, sqrt(
           greatest(0, sum(observed ^ 2 / with_a / with_b) FILTER (observed > 0) - 1)
           / (least(n_a, n_b) - 1)
       ), NULL) AS cramers_v
FROM margins GROUP BY side, column_a, column_b
