WITH ranged AS (
    SELECT edges, side, column_name, value,
           if(min(value) OVER span = max(value) OVER span, 0.5, 0) AS margin,
           min(value) OVER span - margin AS low, max(value) OVER span + margin AS high
    FROM (SELECT *, unnest(['own', 'shared']) AS edges FROM measurement_cells)
    WHERE side <> 'holdout' AND value IS NOT NULL
    WINDOW span AS (PARTITION BY edges, column_name, if(edges = 'own', side, ''))
)
SELECT edges, side, column_name, bin, low + (bin - 1) * (high - low) / 20 AS lo,
       low + bin * (high - low) / 20 AS hi,
       count(*) FILTER (least(floor((20 * (value - low)) / (high - low)) + 1, 20) = bin) AS n
FROM (SELECT *, unnest(range(1, 21))::INT AS bin FROM ranged) GROUP BY ALL
