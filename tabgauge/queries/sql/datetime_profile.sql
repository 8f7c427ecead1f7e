WITH times AS (
    SELECT side, 'measured_at' AS column_name, measured_at AS value
    FROM all_rows WHERE side <> 'holdout'
    UNION ALL SELECT 'current', 'received_at', received_at FROM readings
)
SELECT side, column_name, count(value) AS n, count(*) - n AS n_null,
       count(DISTINCT value) AS n_distinct, min(value) AS first_time, max(value) AS last_time,
       first(value ORDER BY ties DESC, value) AS top_time,
       nullif(max(ties), 0) / count(*) AS top_share
FROM (SELECT *, count(value) OVER (PARTITION BY side, column_name, value) AS ties FROM times)
GROUP BY side, column_name
