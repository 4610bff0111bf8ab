WITH {{current_orders}}
SELECT province, currency, strftime(created_at, '%Y-%m') AS order_month,
       count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM current_orders
GROUP BY ALL
