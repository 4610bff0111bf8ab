WITH RECURSIVE edges AS (
    SELECT DISTINCT ON (instance_id, snapshot_at, waiting_trx_id, blocking_trx_id) * FROM lock_waits
),
paths(instance_id, snapshot_at, start_trx, last_trx, members, tables) AS (
    SELECT instance_id, snapshot_at, waiting_trx_id, blocking_trx_id,
           [waiting_trx_id, blocking_trx_id], [locked_table]
    FROM edges WHERE blocking_trx_id > waiting_trx_id OR blocking_trx_id = waiting_trx_id
    UNION ALL
    SELECT p.instance_id, p.snapshot_at, p.start_trx, e.blocking_trx_id,
           list_append(p.members, e.blocking_trx_id), list_append(p.tables, e.locked_table)
    FROM paths p JOIN edges e ON e.instance_id = p.instance_id AND e.snapshot_at = p.snapshot_at
                              AND e.waiting_trx_id = p.last_trx
    WHERE p.last_trx <> p.start_trx
      AND (e.blocking_trx_id = p.start_trx
           OR (e.blocking_trx_id > p.start_trx AND NOT list_contains(p.members, e.blocking_trx_id)))
)
SELECT instance_id, snapshot_at, members[1:len(members) - 1] AS members,
       CAST(len(members) - 1 AS INTEGER) AS cycle_len, list_sort(list_distinct(tables)) AS locked_tables
FROM paths WHERE last_trx = start_trx
