WITH {{decoded_changes}},
rows_ AS (SELECT province, buyer_id FROM order_snapshot UNION ALL SELECT province, buyer_id FROM changes)
SELECT province, count(DISTINCT buyer_id) AS approx_buyers FROM rows_ GROUP BY province
