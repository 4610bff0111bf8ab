WITH {{current_orders}},
ordered AS (
    SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, order_id ASC) AS INTEGER) AS position,
           order_id, amount, shop_id
    FROM current_orders
)
SELECT * FROM ordered WHERE position BETWEEN 101 AND 150
