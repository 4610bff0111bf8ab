WITH copies AS (SELECT DISTINCT instance_id, schema_name, table_name FROM index_catalog),
n_copies AS (SELECT schema_name, table_name, count(*) AS n_copies FROM copies GROUP BY ALL),
holders AS (SELECT DISTINCT instance_id, schema_name, table_name, index_name FROM index_catalog),
n_holders AS (SELECT schema_name, table_name, index_name, count(*) AS n_holders FROM holders GROUP BY ALL)
SELECT c.instance_id, c.schema_name, c.table_name, h.index_name, n.n_copies, h.n_holders
FROM copies c JOIN n_copies n USING (schema_name, table_name)
JOIN n_holders h USING (schema_name, table_name)
WHERE h.n_holders * 2 > n.n_copies
  AND NOT EXISTS (SELECT 1 FROM holders x WHERE x.instance_id = c.instance_id AND x.schema_name = c.schema_name
                  AND x.table_name = c.table_name AND x.index_name = h.index_name)
