WITH weeks AS (
    SELECT week_start, column_name, n, score, coalesce(score >= 0.1, false) AS drifted,
           week_start - 7 * row_number() OVER (
               PARTITION BY column_name, drifted ORDER BY week_start
           )::INT AS spell
    FROM (
        SELECT week_start, column_name, count(value) AS n FROM measurement_cells
        WHERE side = 'current' AND week_start IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN (SELECT * FROM week_scores WHERE baseline_week IS NULL) USING (week_start, column_name)
)
SELECT * EXCLUDE (spell),
       if(drifted, row_number() OVER spells, 0)::INT AS weeks_drifted, weeks_drifted = 1 AS alert
FROM weeks WINDOW spells AS (PARTITION BY column_name, drifted, spell ORDER BY week_start)
