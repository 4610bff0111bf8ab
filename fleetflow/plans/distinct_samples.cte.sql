-- Metric samples, one row per (instance, sampled_at), each gauge the maximum over copies.
dsamples AS (
    SELECT instance_id, sampled_at, max(cpu_pct) AS cpu_pct, max(io_util_pct) AS io_util_pct,
           max(mem_used_pct) AS mem_used_pct, max(disk_used_bytes) AS disk_used_bytes,
           max(net_bytes_total) AS net_bytes_total, max(threads_running) AS threads_running,
           max(connections) AS connections
    FROM metric_samples GROUP BY instance_id, sampled_at
)
