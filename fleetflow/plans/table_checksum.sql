WITH {{row_checksums}}
SELECT CAST(order_id % 16 AS INTEGER) AS chunk_no, count(*) AS n_rows, CAST(sum(h) AS DECIMAL(38,0)) AS checksum
FROM row_hashes GROUP BY ALL
