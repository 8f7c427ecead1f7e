WITH binned AS (
    SELECT side, week_start, column_name, count(*) FILTER (side = 'reference') OVER own AS m,
           count(*) FILTER (side = 'reference') OVER (own ORDER BY value)
               - count(*) FILTER (side = 'reference') OVER (PARTITION BY column_name, value) AS r,
           least(20 * r // nullif(m, 0), 19) AS bin
    FROM measurement_cells WHERE value IS NOT NULL WINDOW own AS (PARTITION BY column_name)
),
baseline AS (
    SELECT column_name, bin, count(*) / max(m) AS p FROM binned WHERE side = 'reference' GROUP BY ALL
),
weeks AS (
    SELECT week_start, column_name, m, place AS bin, count(*) AS n, avg((b.bin = place)::INT) AS q
    FROM (SELECT *, unnest(range(20)) AS place FROM binned) b
    WHERE side = 'current' AND week_start IS NOT NULL GROUP BY ALL
)
SELECT week_start, column_name, n,
       if(m > 0, sqrt(greatest(0, sum(
           if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (coalesce(p, 0) + q)), 0)
       ) / 2)), NULL) AS distance,
       coalesce(distance >= 0.1, false) AS alert
FROM weeks LEFT JOIN baseline USING (column_name, bin) GROUP BY week_start, column_name, n, m
