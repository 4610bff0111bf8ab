WITH kept AS (
    SELECT order_id, shard_table AS kept_table FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, shard_table) AS rn
        FROM order_snapshot) WHERE rn = 1
),
per_key AS (
    SELECT order_id, CAST(count(*) AS INTEGER) AS n_copies, list_sort(list(DISTINCT shard_table)) AS shard_tables
    FROM order_snapshot GROUP BY order_id HAVING count(DISTINCT shard_table) >= 2
)
SELECT p.order_id, p.n_copies, p.shard_tables,
       'orders_' || lpad(CAST(p.order_id % 64 AS VARCHAR), 4, '0') AS expected_table, k.kept_table,
       list_contains(p.shard_tables, 'orders_' || lpad(CAST(p.order_id % 64 AS VARCHAR), 4, '0')) AS in_expected
FROM per_key p JOIN kept k USING (order_id)
