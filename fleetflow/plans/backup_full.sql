WITH {{row_checksums}}
SELECT 1 AS version, count(*) AS n_rows, CAST(coalesce(sum(h), 0) AS DECIMAL(38,0)) AS checksum FROM row_hashes
