SELECT DISTINCT * FROM metric_samples
WHERE NOT coalesce(cpu_pct < 0 OR cpu_pct > 100, false)
  AND NOT coalesce(io_util_pct < 0 OR io_util_pct > 100, false)
  AND NOT coalesce(mem_used_pct < 0 OR mem_used_pct > 100, false)
  AND NOT coalesce(disk_used_bytes < 0, false)
  AND NOT coalesce(net_bytes_total < 0, false)
  AND NOT coalesce(received_at < sampled_at, false)
