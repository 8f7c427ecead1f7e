SELECT column_name AS feature, target,
       coalesce(count(a) / nullif(sum(count(a)) OVER own, 0), 0) AS ref_share,
       coalesce(count(b) / nullif(sum(count(b)) OVER own, 0), 0) AS cur_share,
       avg(a) AS ref_mean, avg(b) AS cur_mean,
       (cur_share - ref_share) * coalesce(ref_mean, cur_mean) AS mix_effect,
       coalesce(cur_share * (cur_mean - ref_mean), 0) AS within_effect
FROM (
    SELECT *, if(side = 'reference', value, NULL) AS a, if(side = 'current', value, NULL) AS b
    FROM measurement_cells WHERE side <> 'holdout' AND target IS NOT NULL AND value IS NOT NULL
)
GROUP BY column_name, target WINDOW own AS (PARTITION BY column_name)
