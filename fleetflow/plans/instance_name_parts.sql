SELECT instance_id, lower(trim(cluster_name)) AS cluster_key,
       split_part(lower(trim(cluster_name)), '-', 1) AS service,
       CASE WHEN instance_name IS NULL THEN NULL ELSE string_split(instance_name, '-')[-1] END AS member,
       lower(split_part(host, '.', 1)) AS host_short,
       lower(split_part(host, '.', 1)) || ':' || CAST(port AS VARCHAR) AS endpoint
FROM db_instances
