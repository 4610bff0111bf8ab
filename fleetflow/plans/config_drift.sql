WITH {{normalised_settings}},
latest AS (
    SELECT * FROM nsettings s
    WHERE collected_at = (SELECT max(collected_at) FROM nsettings t WHERE t.instance_id = s.instance_id)
),
clusters AS (SELECT instance_id, lower(trim(cluster_name)) AS cluster FROM db_instances),
members AS (SELECT DISTINCT l.instance_id, c.cluster FROM latest l JOIN clusters c USING (instance_id)),
held AS (
    SELECT c.cluster, l.instance_id, l.param, l.norm_value
    FROM latest l JOIN clusters c USING (instance_id)
    WHERE l.param <> 'read_only' AND l.norm_value IS NOT NULL
),
votes AS (SELECT cluster, param, norm_value, count(*) AS n_agree FROM held GROUP BY ALL),
majority AS (
    SELECT cluster, param, norm_value AS majority_value, n_agree FROM (
        SELECT *, row_number() OVER (PARTITION BY cluster, param ORDER BY n_agree DESC, norm_value) AS rn
        FROM votes) WHERE rn = 1
)
SELECT h.cluster, h.instance_id, h.param AS param_name, 'differs' AS kind, h.norm_value AS value,
       m.majority_value, m.n_agree
FROM held h JOIN majority m USING (cluster, param)
WHERE h.norm_value <> m.majority_value
UNION ALL
SELECT m.cluster, mb.instance_id, m.param, 'missing', NULL, m.majority_value, m.n_agree
FROM majority m JOIN members mb USING (cluster)
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.instance_id = mb.instance_id AND h.param = m.param)
