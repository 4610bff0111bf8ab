WITH {{current_orders}}
SELECT CAST(3 - (GROUPING(province) + GROUPING(currency) + GROUPING(status)) AS INTEGER) AS level,
       province, currency, status, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM current_orders
GROUP BY ROLLUP (province, currency, status)
