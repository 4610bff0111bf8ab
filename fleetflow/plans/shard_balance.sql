WITH {{current_orders}},
assigned AS (SELECT order_id % 64 AS old_no, coalesce(shop_id % 64, 0) AS shard_no FROM current_orders),
per_shard AS (
    SELECT shard_no, count(*) AS n_rows, count(*) FILTER (WHERE old_no <> shard_no) AS n_moved
    FROM assigned GROUP BY shard_no
),
shards AS (SELECT CAST(unnest(range(64)) AS INTEGER) AS shard_no)
SELECT s.shard_no, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_moved, 0) AS n_moved,
       coalesce(p.n_rows, 0) / ((SELECT count(*) FROM current_orders) / 64.0) AS skew
FROM shards s LEFT JOIN per_shard p USING (shard_no)
