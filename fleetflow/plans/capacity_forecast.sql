WITH disk AS (
    SELECT instance_id, sampled_at, max(disk_used_bytes) AS used
    FROM metric_samples WHERE disk_used_bytes IS NOT NULL
    GROUP BY instance_id, sampled_at
),
fit AS (
    SELECT instance_id, count(*) AS n_samples,
           regr_slope(CAST(used AS DOUBLE), epoch_us(sampled_at - TIMESTAMP '2026-06-01 00:00:00') / 86400e6) AS slope_bytes_per_day,
           arg_max(used, sampled_at) AS last_used_bytes
    FROM disk GROUP BY instance_id HAVING count(*) >= 2
)
SELECT f.instance_id, f.n_samples, f.slope_bytes_per_day, f.last_used_bytes,
       i.disk_capacity_bytes AS capacity_bytes,
       CASE WHEN f.slope_bytes_per_day > 0 AND i.disk_capacity_bytes IS NOT NULL
            THEN (i.disk_capacity_bytes - f.last_used_bytes) / f.slope_bytes_per_day END AS days_to_full
FROM fit f LEFT JOIN db_instances i USING (instance_id)
