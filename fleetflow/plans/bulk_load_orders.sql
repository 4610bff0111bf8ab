WITH tagged AS (
    SELECT status IS NULL OR NOT coalesce(amount > 0, false)
           OR shard_table IS DISTINCT FROM 'orders_' || lpad(CAST(order_id % 64 AS VARCHAR), 4, '0') AS rejected
    FROM order_snapshot
),
counts AS (SELECT count(*) AS n_read, count(*) FILTER (WHERE rejected) AS n_rejected FROM tagged)
SELECT n_read,
       CASE WHEN n_rejected <= 0.05 * n_read THEN n_read - n_rejected ELSE 0 END AS n_loaded,
       n_rejected, n_rejected <= 0.05 * n_read AS loaded
FROM counts
