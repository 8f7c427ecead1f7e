WITH features AS (SELECT * FROM column_types WHERE is_measurement OR is_category),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           CASE WHEN a.is_measurement AND b.is_measurement THEN 'spearman'
                WHEN a.is_category AND b.is_category THEN 'theils_u'
                ELSE 'correlation_ratio' END AS method
    FROM features a JOIN features b ON a.column_name < b.column_name
),
own AS (SELECT * FROM paired_cells JOIN pairs USING (column_a, column_b) WHERE side = 'reference'),
mixed AS (
    SELECT column_a, column_b, coalesce(x, y) AS number,
           if(column_a LIKE '%cm', text_b, text_a) AS category,
           avg(number) OVER (PARTITION BY column_a, column_b, category) AS category_mean
    FROM own WHERE method = 'correlation_ratio' AND number IS NOT NULL AND category IS NOT NULL
),
scores AS (
    SELECT column_a, column_b, n, spearman AS score FROM correlations WHERE side = 'reference'
    UNION ALL
    SELECT column_a, column_b, count(*),
           2 - 2 * entropy(to_json([text_a, text_b])::VARCHAR)
               / nullif(entropy(text_a) + entropy(text_b), 0)
    FROM own WHERE method = 'theils_u' AND text_a IS NOT NULL AND text_b IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT column_a, column_b, count(*),
           if(min(number) < max(number), sqrt(var_pop(category_mean) / var_pop(number)), NULL)
    FROM mixed GROUP BY ALL
)
SELECT column_a, column_b, method, coalesce(n, 0) AS n, score,
       if(score > 0.9, 'fail', 'pass') AS status
FROM pairs LEFT JOIN scores USING (column_a, column_b)
