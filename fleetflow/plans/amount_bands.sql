WITH {{current_orders}},
per_band AS (
    SELECT currency, CAST(floor(amount / 100) * 100 AS BIGINT) AS band_floor, count(*) AS n_orders,
           CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
    FROM current_orders WHERE amount IS NOT NULL GROUP BY ALL
),
scaled AS (
    SELECT *, CAST(amount_total * 100 AS HUGEINT) AS cents,
           CAST(sum(amount_total) OVER (PARTITION BY currency) * 100 AS HUGEINT) AS cur_cents
    FROM per_band
)
SELECT currency, band_floor, n_orders, amount_total,
       CAST(sign(cents) * ((2 * abs(cents) + n_orders) // (2 * n_orders)) / 100 AS DECIMAL(38,2)) AS amount_avg,
       CASE WHEN cur_cents <> 0 THEN
            CAST(sign(cents) * sign(cur_cents) * ((2 * abs(cents * 1000000) + abs(cur_cents)) // (2 * abs(cur_cents))) / 10000 AS DECIMAL(38,4))
       END AS share_pct
FROM scaled
