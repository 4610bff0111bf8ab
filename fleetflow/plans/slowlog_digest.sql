WITH {{slow_fingerprints}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fp_hash ORDER BY query_time_s NULLS LAST) AS rn,
              count(query_time_s) OVER (PARTITION BY fp_hash) AS n
    FROM slow_fp
),
per_shape AS (
    SELECT fp_hash, min(fingerprint) AS fingerprint, count(*) AS calls,
           sum(query_time_s) AS total_time_s, avg(query_time_s) AS avg_time_s,
           min(query_time_s) FILTER (WHERE rn >= greatest(ceil(0.95 * n), 1)) AS p95_time_s,
           max(query_time_s) AS max_time_s,
           sum(rows_examined) AS examined, sum(rows_sent) AS sent,
           count(DISTINCT instance_id) AS n_instances, min(ts) AS first_seen, max(ts) AS last_seen
    FROM ranked GROUP BY fp_hash
)
SELECT CAST(row_number() OVER (ORDER BY total_time_s DESC NULLS LAST, fp_hash) AS INTEGER) AS rank,
       fp_hash, fingerprint, calls, total_time_s, avg_time_s, p95_time_s, max_time_s,
       total_time_s / (SELECT sum(query_time_s) FROM slow_fp) AS time_share,
       CASE WHEN sent <> 0 THEN CAST(examined AS DOUBLE) / sent END AS examined_per_sent,
       n_instances, first_seen, last_seen
FROM per_shape
ORDER BY total_time_s DESC NULLS LAST, fp_hash
LIMIT 20
