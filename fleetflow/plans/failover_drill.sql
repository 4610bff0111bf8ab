-- What each replica would lack if every primary crashed at 2026-06-10 12:00:00.
WITH {{replica_sets}},
serving AS (
    SELECT * FROM replicas
    WHERE decommissioned_at IS NULL OR decommissioned_at > TIMESTAMP '2026-06-10 12:00:00'
),
held AS (
    SELECT DISTINCT replica_instance_id, source_instance_id, txn_no FROM replica_applies
    WHERE apply_ts <= TIMESTAMP '2026-06-10 12:00:00'
),
written AS (
    SELECT source_instance_id, txn_no FROM txn_commits WHERE commit_ts <= TIMESTAMP '2026-06-10 12:00:00'
),
sources AS (SELECT DISTINCT source_instance_id FROM txn_commits),
lost AS (
    SELECT source_instance_id, count(*) AS n_lost FROM written w
    WHERE NOT EXISTS (SELECT 1 FROM held h JOIN serving s USING (source_instance_id, replica_instance_id)
                      WHERE h.source_instance_id = w.source_instance_id AND h.txn_no = w.txn_no)
    GROUP BY ALL
),
errant AS (
    SELECT replica_instance_id, count(*) AS n_errant FROM held h
    WHERE NOT EXISTS (SELECT 1 FROM txn_commits c
                      WHERE c.source_instance_id = h.source_instance_id AND c.txn_no = h.txn_no)
    GROUP BY ALL
),
missing AS (
    SELECT s.source_instance_id, s.replica_instance_id, count(*) AS n_missing
    FROM serving s JOIN written w USING (source_instance_id)
    ANTI JOIN held h ON h.source_instance_id = s.source_instance_id AND h.txn_no = w.txn_no
                    AND h.replica_instance_id = s.replica_instance_id
    GROUP BY ALL
),
counted AS (
    SELECT source_instance_id, s.replica_instance_id,
           CASE WHEN s.replica_instance_id IS NOT NULL THEN coalesce(n_missing, 0) END AS n_missing,
           coalesce(n_lost, 0) AS n_lost,
           CASE WHEN s.replica_instance_id IS NOT NULL THEN coalesce(n_errant, 0) END AS n_errant
    FROM sources LEFT JOIN serving s USING (source_instance_id)
    LEFT JOIN missing m USING (source_instance_id, replica_instance_id)
    LEFT JOIN lost USING (source_instance_id)
    LEFT JOIN errant e ON e.replica_instance_id = s.replica_instance_id
)
SELECT *, replica_instance_id IS NOT NULL AND row_number() OVER (
           PARTITION BY source_instance_id ORDER BY n_missing, n_errant, replica_instance_id) = 1 AS promote
FROM counted
