-- The other members of each source's cluster, with the time they left service.
replicas AS (
    SELECT s.instance_id AS source_instance_id, r.instance_id AS replica_instance_id, r.decommissioned_at
    FROM db_instances s JOIN db_instances r
      ON lower(trim(r.cluster_name)) = lower(trim(s.cluster_name)) AND r.instance_id <> s.instance_id
    WHERE s.instance_id IN (SELECT source_instance_id FROM txn_commits)
)
