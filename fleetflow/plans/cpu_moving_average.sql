WITH {{distinct_samples}}
SELECT instance_id, sampled_at, cpu_pct,
       avg(cpu_pct) OVER w AS avg_cpu_1h, max(cpu_pct) OVER w AS max_cpu_1h,
       count(*) OVER w AS n_in_window
FROM dsamples
WINDOW w AS (PARTITION BY instance_id ORDER BY sampled_at
             RANGE BETWEEN INTERVAL '59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)
