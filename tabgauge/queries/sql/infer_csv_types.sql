SELECT file_name, field_no,
       count(*) FILTER (f IN ('', 'NA', 'NaN')) AS n_missing,
       count(*) FILTER (regexp_full_match(f, '[+-]?[0-9]{1,18}')) AS n_integer,
       count(*) FILTER (regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           - n_integer AS n_decimal,
       count(*) - n_missing - n_integer - n_decimal AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer = count(*) THEN 'bigint' ELSE 'double' END
           AS inferred_type
FROM (
    SELECT file_name, unnest([1, 2, 3, 4, 5]) AS field_no, unnest(fields) AS f
    FROM delivered_fields WHERE line_no <> 1 AND len(fields) = 5
)
GROUP BY file_name, field_no
