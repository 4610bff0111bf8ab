WITH {{slow_fingerprints}},
per_shape AS (
    SELECT fp_hash,
           count(*) FILTER (WHERE ts < TIMESTAMP '2026-06-08 00:00:00') AS calls_before,
           count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-08 00:00:00' OR ts IS NULL) AS calls_after,
           avg(query_time_s) FILTER (WHERE ts < TIMESTAMP '2026-06-08 00:00:00') AS avg_before,
           avg(query_time_s) FILTER (WHERE ts >= TIMESTAMP '2026-06-08 00:00:00' OR ts IS NULL) AS avg_after
    FROM slow_fp GROUP BY fp_hash
),
labelled AS (
    SELECT *, CASE WHEN calls_before = 0 THEN 'new'
                   WHEN calls_after = 0 THEN 'gone'
                   WHEN calls_before >= 5 AND calls_after >= 5 AND avg_after >= 1.5 * avg_before THEN 'slower'
                   WHEN calls_before >= 5 AND calls_after >= 5 AND avg_after * 1.5 <= avg_before THEN 'faster'
              END AS status
    FROM per_shape
)
SELECT fp_hash, status, calls_before, calls_after, avg_before, avg_after,
       avg_after / avg_before AS ratio
FROM labelled WHERE status IS NOT NULL
