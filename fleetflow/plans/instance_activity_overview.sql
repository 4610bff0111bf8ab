WITH {{slow_records}},
{{error_events}},
ids AS (
    SELECT instance_id FROM db_instances UNION SELECT instance_id FROM metric_samples
    UNION SELECT instance_id FROM slow_statements UNION SELECT instance_id FROM error_events
)
SELECT ids.instance_id,
       EXISTS (SELECT 1 FROM db_instances d WHERE d.instance_id = ids.instance_id) AS in_inventory,
       (SELECT count(DISTINCT sampled_at) FROM metric_samples m WHERE m.instance_id = ids.instance_id) AS n_samples,
       (SELECT count(*) FROM slow_statements s WHERE s.instance_id = ids.instance_id) AS n_slow,
       (SELECT count(*) FROM error_events e WHERE e.instance_id = ids.instance_id AND e.severity = 'ERROR') AS n_errors
FROM ids
