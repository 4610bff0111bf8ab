WITH {{slow_records}}
SELECT lower(trim(i.cluster_name)) AS cluster, i.role,
       count(DISTINCT s.instance_id) AS n_instances, count(*) AS n_statements,
       sum(s.query_time_s) AS total_time_s, max(s.query_time_s) AS max_time_s
FROM slow_statements s JOIN db_instances i ON i.instance_id = s.instance_id
GROUP BY ALL
