SELECT column_name, coalesce(sum(n_rows), 0)::BIGINT AS n_special,
       n_special / (SELECT count(*) FROM specimens) AS share,
       first(spelling ORDER BY n_rows DESC, spelling) AS top_value,
       if(n_special / (SELECT count(*) FROM specimens) > 0.001, 'warn', 'pass') AS status
FROM column_types
LEFT JOIN (
    SELECT * FROM spellings
    WHERE side = 'reference' AND regexp_full_match(spelling, '[^\p{L}\p{N}]+')
) USING (column_name)
WHERE column_type = 'VARCHAR' GROUP BY column_name
