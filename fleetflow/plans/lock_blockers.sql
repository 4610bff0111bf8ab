WITH RECURSIVE edges AS (
    SELECT DISTINCT ON (instance_id, snapshot_at, waiting_trx_id, blocking_trx_id) * FROM lock_waits
),
roots AS (
    SELECT DISTINCT instance_id, snapshot_at, blocking_trx_id AS root FROM edges e
    WHERE NOT EXISTS (SELECT 1 FROM edges w WHERE w.instance_id = e.instance_id
                      AND w.snapshot_at = e.snapshot_at AND w.waiting_trx_id = e.blocking_trx_id)
),
reach(instance_id, snapshot_at, root, trx, depth) AS (
    SELECT r.instance_id, r.snapshot_at, r.root, e.waiting_trx_id, 1
    FROM roots r JOIN edges e ON e.instance_id = r.instance_id AND e.snapshot_at = r.snapshot_at
                              AND e.blocking_trx_id = r.root
    UNION
    SELECT x.instance_id, x.snapshot_at, x.root, e.waiting_trx_id, x.depth + 1
    FROM reach x JOIN edges e ON e.instance_id = x.instance_id AND e.snapshot_at = x.snapshot_at
                              AND e.blocking_trx_id = x.trx
    WHERE x.depth < 200 AND e.waiting_trx_id <> x.root
),
shortest AS (
    SELECT instance_id, snapshot_at, root, trx, min(depth) AS depth FROM reach GROUP BY ALL
),
waits_by_trx AS (
    SELECT instance_id, snapshot_at, waiting_trx_id AS trx, sum(wait_ms) AS ms FROM edges GROUP BY ALL
)
SELECT s.instance_id, s.snapshot_at, s.root AS root_trx_id,
       (SELECT count(DISTINCT waiting_trx_id) FROM edges e WHERE e.instance_id = s.instance_id
          AND e.snapshot_at = s.snapshot_at AND e.blocking_trx_id = s.root) AS n_direct,
       count(*) AS n_blocked, CAST(max(s.depth) AS INTEGER) AS max_depth,
       CAST(sum(coalesce(w.ms, 0)) AS BIGINT) AS total_wait_ms
FROM shortest s LEFT JOIN waits_by_trx w
  ON w.instance_id = s.instance_id AND w.snapshot_at = s.snapshot_at AND w.trx = s.trx
GROUP BY s.instance_id, s.snapshot_at, s.root
