WITH {{distinct_samples}},
inside AS (
    SELECT *, date_trunc('hour', sampled_at) AS hour_start FROM dsamples
    WHERE sampled_at >= TIMESTAMP '2026-06-01 00:00:00' AND sampled_at < TIMESTAMP '2026-06-15 00:00:00'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, hour_start ORDER BY cpu_pct NULLS LAST) AS rn,
              count(cpu_pct) OVER (PARTITION BY instance_id, hour_start) AS n
    FROM inside
),
stats AS (
    SELECT instance_id, hour_start, count(*) AS n_samples, avg(cpu_pct) AS avg_cpu, max(cpu_pct) AS max_cpu,
           min(cpu_pct) FILTER (WHERE rn >= greatest(ceil(0.95 * n), 1)) AS p95_cpu,
           avg(io_util_pct) AS avg_io, max(mem_used_pct) AS max_mem
    FROM ranked GROUP BY instance_id, hour_start
),
grid AS (
    SELECT i.instance_id, h.hour_start
    FROM (SELECT DISTINCT instance_id FROM metric_samples) i,
         (SELECT unnest(range(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-06-15 00:00:00', INTERVAL 1 HOUR)) AS hour_start) h
)
SELECT g.instance_id, g.hour_start, coalesce(s.n_samples, 0) AS n_samples, s.avg_cpu, s.max_cpu,
       s.p95_cpu, s.avg_io, s.max_mem
FROM grid g LEFT JOIN stats s USING (instance_id, hour_start)
