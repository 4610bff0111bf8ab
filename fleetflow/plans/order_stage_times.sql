-- Durations of order stages per status and next status.
WITH {{current_orders}},
staged AS (
    SELECT *, CASE WHEN op = 'D' THEN 'deleted' ELSE 'status ' || coalesce(
                  upper(regexp_replace(status, '^\s+|\s+$', '', 'g')), 'UNKNOWN') END AS stage,
           row_number() OVER (PARTITION BY order_id ORDER BY src, commit_ts NULLS FIRST, site NULLS FIRST,
                              binlog NULLS FIRST, pos NULLS FIRST, row_index NULLS FIRST) AS event_no
    FROM events
),
marked AS (
    SELECT *, lag(stage) OVER (PARTITION BY order_id ORDER BY event_no) AS before FROM staged
),
stages AS (
    SELECT op, stage, event_ts, lead(stage) OVER w AS next_stage, lead(event_ts) OVER w AS until
    FROM marked WHERE before IS NULL OR before <> stage
    WINDOW w AS (PARTITION BY order_id ORDER BY event_no)
),
timed AS (
    SELECT substr(stage, 8) AS from_status,
           CASE WHEN next_stage IS NULL THEN 'OPEN' WHEN next_stage = 'deleted' THEN 'DELETED'
                ELSE substr(next_stage, 8) END AS to_status,
           CAST(floor((epoch_us(until) - epoch_us(event_ts)) / 1000.0) AS BIGINT) AS ms
    FROM stages WHERE op NOT IN ('B', 'D')
)
SELECT from_status, to_status, count(*) AS n_stages, quantile_disc(ms, 0.5) AS p50_ms,
       quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM timed GROUP BY ALL
