WITH {{decoded_changes}},
delays AS (
    SELECT partition_no, time_bucket(INTERVAL 1 HOUR, epoch_ms(es)) AS hour_start,
           CAST(floor((epoch_us(received_at) - epoch_us(epoch_ms(es))) / 1000.0) AS BIGINT) AS delay_ms
    FROM distinct_msg
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no, hour_start ORDER BY delay_ms NULLS LAST) AS rn,
              count(delay_ms) OVER (PARTITION BY partition_no, hour_start) AS n
    FROM delays
)
SELECT partition_no, hour_start, count(*) AS n_messages,
       min(delay_ms) FILTER (WHERE rn >= greatest(ceil(0.5 * n), 1)) AS p50_ms,
       min(delay_ms) FILTER (WHERE rn >= greatest(ceil(0.95 * n), 1)) AS p95_ms,
       max(delay_ms) AS max_ms
FROM ranked GROUP BY ALL
