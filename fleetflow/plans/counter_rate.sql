WITH {{distinct_samples}},
series AS (
    SELECT instance_id, sampled_at, net_bytes_total AS v,
           lag(net_bytes_total) OVER (PARTITION BY instance_id ORDER BY sampled_at) AS pv,
           lag(sampled_at) OVER (PARTITION BY instance_id ORDER BY sampled_at) AS pt
    FROM dsamples
)
SELECT instance_id, sampled_at, epoch_us(sampled_at - pt) / 1e6 AS seconds,
       CASE WHEN v < pv THEN v ELSE v - pv END AS delta_bytes,
       CAST(CASE WHEN v < pv THEN v ELSE v - pv END AS DOUBLE) / nullif(epoch_us(sampled_at - pt) / 1e6, 0) AS bytes_per_s,
       v < pv AS reset
FROM series WHERE pt IS NOT NULL
