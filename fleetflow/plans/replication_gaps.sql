WITH clusters AS (SELECT instance_id, lower(trim(cluster_name)) AS cluster FROM db_instances),
pairs AS (
    SELECT DISTINCT s.instance_id AS source_instance_id, r.instance_id AS replica_instance_id
    FROM clusters s JOIN clusters r ON r.cluster = s.cluster AND r.instance_id <> s.instance_id
    WHERE s.instance_id IN (SELECT source_instance_id FROM txn_commits)
),
missing AS (
    SELECT DISTINCT p.replica_instance_id, c.source_instance_id, c.txn_no, 'missing' AS kind
    FROM txn_commits c JOIN pairs p USING (source_instance_id)
    WHERE NOT EXISTS (SELECT 1 FROM replica_applies a WHERE a.replica_instance_id = p.replica_instance_id
                      AND a.source_instance_id = c.source_instance_id AND a.txn_no = c.txn_no)
),
extra AS (
    SELECT DISTINCT a.replica_instance_id, a.source_instance_id, a.txn_no, 'extra' AS kind
    FROM replica_applies a
    WHERE NOT EXISTS (SELECT 1 FROM txn_commits c WHERE c.source_instance_id = a.source_instance_id AND c.txn_no = a.txn_no)
),
rows_ AS (SELECT * FROM missing UNION ALL SELECT * FROM extra),
islands AS (
    SELECT *, txn_no - row_number() OVER (PARTITION BY replica_instance_id, source_instance_id, kind ORDER BY txn_no) AS grp
    FROM rows_
)
SELECT replica_instance_id, source_instance_id, kind, min(txn_no) AS first_txn, max(txn_no) AS last_txn,
       count(*) AS n_txn
FROM islands GROUP BY replica_instance_id, source_instance_id, kind, grp
