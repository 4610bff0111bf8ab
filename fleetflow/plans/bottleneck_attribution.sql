WITH {{slow_records}},
{{distinct_samples}},
candidates AS (
    SELECT s.instance_id, s.file_name, s.start_line, s.ts, d.sampled_at, d.cpu_pct, d.io_util_pct, d.mem_used_pct,
           row_number() OVER (PARTITION BY s.instance_id, s.file_name, s.start_line ORDER BY d.sampled_at DESC) AS rn
    FROM slow_statements s JOIN dsamples d
      ON d.instance_id = s.instance_id AND d.sampled_at <= s.ts AND d.sampled_at >= s.ts - INTERVAL 10 MINUTE
),
chosen AS (SELECT * FROM candidates WHERE rn = 1)
SELECT s.instance_id, s.file_name, s.start_line, s.ts, c.sampled_at AS sample_at,
       CASE WHEN c.cpu_pct IS NOT NULL AND c.cpu_pct >= coalesce(c.io_util_pct, c.cpu_pct) AND c.cpu_pct >= coalesce(c.mem_used_pct, c.cpu_pct) THEN 'cpu'
            WHEN c.io_util_pct IS NOT NULL AND c.io_util_pct >= coalesce(c.mem_used_pct, c.io_util_pct) THEN 'io'
            WHEN c.mem_used_pct IS NOT NULL THEN 'memory'
            ELSE 'unknown' END AS label
FROM slow_statements s LEFT JOIN chosen c USING (instance_id, file_name, start_line)
