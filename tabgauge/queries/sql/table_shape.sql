SELECT 'reference' AS side, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE specimens)) AS n_columns
FROM specimens
UNION ALL
SELECT 'current', count(*), (SELECT count(*) FROM (DESCRIBE readings)) FROM readings
