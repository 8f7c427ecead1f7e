WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT week_start, count(*) // 4 AS n_rows, row_number() OVER (ORDER BY week_start) AS week_no
    FROM measurement_cells WHERE side = 'current' AND week_start IS NOT NULL GROUP BY week_start
),
verdicts AS MATERIALIZED (
    SELECT baseline_week, week_start, max(score) AS max_score,
           count(*) FILTER (score >= 0.1)::INT AS n_drifted
    FROM week_scores GROUP BY ALL
),
walk AS (
    SELECT 0::BIGINT AS week_no, NULL::DATE AS week_start, NULL::DATE AS baseline_week,
           0::BIGINT AS n_rows, NULL::DOUBLE AS max_score, 0 AS n_drifted
    UNION ALL
    SELECT weeks.week_no, weeks.week_start, carried, weeks.n_rows, v.max_score,
           coalesce(v.n_drifted, 0)
    FROM (SELECT week_no, if(n_drifted >= 2, week_start, baseline_week) AS carried FROM walk) last
    JOIN weeks ON weeks.week_no = last.week_no + 1
    LEFT JOIN verdicts v
        ON v.week_start = weeks.week_start AND v.baseline_week IS NOT DISTINCT FROM carried
)
SELECT * EXCLUDE (week_no), n_drifted >= 2 AS is_reset FROM walk WHERE week_no > 0
