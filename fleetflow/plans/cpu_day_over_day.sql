WITH {{distinct_samples}},
daily AS (
    SELECT instance_id, CAST(sampled_at AS DATE) AS day, avg(cpu_pct) AS avg_cpu
    FROM dsamples WHERE cpu_pct IS NOT NULL GROUP BY ALL
)
SELECT d.instance_id, d.day, d.avg_cpu, p.avg_cpu AS prev_avg_cpu, d.avg_cpu - p.avg_cpu AS change
FROM daily d LEFT JOIN daily p ON p.instance_id = d.instance_id AND p.day = d.day - 1
