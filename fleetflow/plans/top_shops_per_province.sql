WITH {{current_orders}},
per_shop AS (
    SELECT province, shop_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total, count(*) AS n_orders
    FROM current_orders GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY amount_total DESC, shop_id ASC NULLS LAST) AS INTEGER) AS rank
    FROM per_shop
)
SELECT province, rank, shop_id, amount_total, n_orders FROM ranked WHERE rank <= 5
