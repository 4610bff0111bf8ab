-- The slowest complete statement of every shape.
WITH {{slow_fingerprints}}
SELECT fp_hash, fingerprint, instance_id, file_name, start_line, ts, query_time_s, db_name, sql_text
FROM slow_fp
QUALIFY row_number() OVER (PARTITION BY fp_hash ORDER BY query_time_s DESC NULLS LAST, ts NULLS LAST,
                           instance_id, file_name, start_line) = 1
