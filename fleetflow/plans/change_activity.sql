WITH {{decoded_changes}},
buckets AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, commit_ts) AS bucket_start,
           count(*) FILTER (WHERE op = 'I') AS n_insert, count(*) FILTER (WHERE op = 'U') AS n_update,
           count(*) FILTER (WHERE op = 'D') AS n_delete, count(DISTINCT order_id) AS n_orders
    FROM changes GROUP BY ALL
),
counted AS (SELECT *, n_insert + n_update + n_delete AS n_changes FROM buckets)
SELECT bucket_start, n_insert, n_update, n_delete, n_changes, n_orders,
       n_changes > 5 * (SELECT median(n_changes) FROM counted) AS is_burst
FROM counted
