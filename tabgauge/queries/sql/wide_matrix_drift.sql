WITH cells AS (
    SELECT generate_subscripts(embedding, 1)::INT AS feature_no, unnest(embedding)::DOUBLE AS raw, older
    FROM (
        SELECT *, row_number() OVER (ORDER BY vec_id) <= floor(count(*) OVER () * 0.7::DOUBLE) AS older
        FROM embeddings
    )
),
steps AS (
    SELECT *, abs(count(a) OVER rising / count(a) OVER own - count(b) OVER rising / count(b) OVER own)
                  * (lead(value) OVER rising - value) AS area
    FROM (
        SELECT feature_no, if(isfinite(raw), raw, NULL) AS value,
               if(older, value, NULL) AS a, if(older, NULL, value) AS b
        FROM cells
    )
    WINDOW own AS (PARTITION BY feature_no), rising AS (PARTITION BY feature_no ORDER BY value)
),
scores AS (
    SELECT feature_no, count(a) AS n_ref, count(b) AS n_cur, avg(a) AS ref_mean, avg(b) AS cur_mean,
           if(n_ref > 0 AND n_cur > 0, coalesce(sum(area), 0) / greatest(stddev_pop(a), 0.001), NULL)
               AS score,
           coalesce(score >= 0.1, false) AS drifted
    FROM steps GROUP BY feature_no
)
SELECT *, avg(drifted::INT) OVER () AS drift_share, drift_share >= 0.5 AS dataset_drift FROM scores
