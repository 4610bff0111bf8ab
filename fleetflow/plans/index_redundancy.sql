WITH idx AS (
    SELECT *, list_transform(column_names, lambda c: lower(c)) AS cols FROM index_catalog
),
pairs AS (
    SELECT a.instance_id, a.schema_name, a.table_name, a.index_name, a.column_names,
           b.index_name AS b_name, len(b.cols) AS b_len
    FROM idx a JOIN idx b
      ON a.instance_id = b.instance_id AND a.schema_name = b.schema_name AND a.table_name = b.table_name
     AND a.index_name <> b.index_name
    WHERE NOT coalesce(a.is_unique, false) AND len(a.cols) > 0
      AND len(b.cols) >= len(a.cols) AND b.cols[1:len(a.cols)] = a.cols
      AND (len(b.cols) > len(a.cols) OR coalesce(b.is_unique, false) OR b.index_name < a.index_name)
)
SELECT instance_id, schema_name, table_name, index_name, b_name AS covered_by, column_names FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id, schema_name, table_name, index_name
                                 ORDER BY b_len DESC, b_name) AS rn FROM pairs) WHERE rn = 1
