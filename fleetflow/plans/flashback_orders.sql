-- Orders that changed on 2026-06-05, with that day undone and later changes kept.
WITH {{current_orders}},
day_before AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY src DESC, commit_ts DESC NULLS LAST, site DESC NULLS LAST, binlog DESC NULLS LAST,
                     pos DESC NULLS LAST, row_index DESC NULLS LAST) AS place
        FROM events WHERE src = 0 OR commit_ts < TIMESTAMP '2026-06-05 00:00:00') WHERE place = 1 AND op <> 'D'
),
day_after AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY src DESC, commit_ts DESC NULLS LAST, site DESC NULLS LAST, binlog DESC NULLS LAST,
                     pos DESC NULLS LAST, row_index DESC NULLS LAST) AS place
        FROM events WHERE src = 0 OR commit_ts < TIMESTAMP '2026-06-06 00:00:00') WHERE place = 1 AND op <> 'D'
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY src DESC, commit_ts DESC NULLS LAST, site DESC NULLS LAST, binlog DESC NULLS LAST,
                     pos DESC NULLS LAST, row_index DESC NULLS LAST) AS place
        FROM events WHERE true) WHERE place = 1 AND op <> 'D'
),
ids AS (SELECT order_id FROM day_before UNION SELECT order_id FROM day_after),
states AS (
    SELECT i.order_id, a.order_id IS NOT NULL AS in_a, b.order_id IS NOT NULL AS in_b, c.order_id IS NOT NULL AS in_c,
           (c.shop_id, c.buyer_id, c.status, c.amount, c.currency, c.province, c.created_at, c.updated_at, c.remark, c.coupon_code) IS NOT DISTINCT FROM (b.shop_id, b.buyer_id, b.status, b.amount, b.currency, b.province, b.created_at, b.updated_at, b.remark, b.coupon_code) AS b_is_c,
           a.shop_id AS a_shop_id, c.shop_id AS c_shop_id, CASE WHEN b.shop_id IS DISTINCT FROM a.shop_id AND c.shop_id IS NOT DISTINCT FROM b.shop_id
                THEN a.shop_id ELSE c.shop_id END AS m_shop_id,
           a.buyer_id AS a_buyer_id, c.buyer_id AS c_buyer_id, CASE WHEN b.buyer_id IS DISTINCT FROM a.buyer_id AND c.buyer_id IS NOT DISTINCT FROM b.buyer_id
                THEN a.buyer_id ELSE c.buyer_id END AS m_buyer_id,
           a.status AS a_status, c.status AS c_status, CASE WHEN b.status IS DISTINCT FROM a.status AND c.status IS NOT DISTINCT FROM b.status
                THEN a.status ELSE c.status END AS m_status,
           a.amount AS a_amount, c.amount AS c_amount, CASE WHEN b.amount IS DISTINCT FROM a.amount AND c.amount IS NOT DISTINCT FROM b.amount
                THEN a.amount ELSE c.amount END AS m_amount,
           a.currency AS a_currency, c.currency AS c_currency, CASE WHEN b.currency IS DISTINCT FROM a.currency AND c.currency IS NOT DISTINCT FROM b.currency
                THEN a.currency ELSE c.currency END AS m_currency,
           a.province AS a_province, c.province AS c_province, CASE WHEN b.province IS DISTINCT FROM a.province AND c.province IS NOT DISTINCT FROM b.province
                THEN a.province ELSE c.province END AS m_province,
           a.created_at AS a_created_at, c.created_at AS c_created_at, CASE WHEN b.created_at IS DISTINCT FROM a.created_at AND c.created_at IS NOT DISTINCT FROM b.created_at
                THEN a.created_at ELSE c.created_at END AS m_created_at,
           a.updated_at AS a_updated_at, c.updated_at AS c_updated_at, CASE WHEN b.updated_at IS DISTINCT FROM a.updated_at AND c.updated_at IS NOT DISTINCT FROM b.updated_at
                THEN a.updated_at ELSE c.updated_at END AS m_updated_at,
           a.remark AS a_remark, c.remark AS c_remark, CASE WHEN b.remark IS DISTINCT FROM a.remark AND c.remark IS NOT DISTINCT FROM b.remark
                THEN a.remark ELSE c.remark END AS m_remark,
           a.coupon_code AS a_coupon_code, c.coupon_code AS c_coupon_code, CASE WHEN b.coupon_code IS DISTINCT FROM a.coupon_code AND c.coupon_code IS NOT DISTINCT FROM b.coupon_code
                THEN a.coupon_code ELSE c.coupon_code END AS m_coupon_code
    FROM ids i LEFT JOIN day_before a USING (order_id) LEFT JOIN day_after b USING (order_id)
    LEFT JOIN latest c USING (order_id)
    WHERE a.order_id IS NULL OR b.order_id IS NULL OR (a.shop_id, a.buyer_id, a.status, a.amount, a.currency, a.province, a.created_at, a.updated_at, a.remark, a.coupon_code) IS DISTINCT FROM (b.shop_id, b.buyer_id, b.status, b.amount, b.currency, b.province, b.created_at, b.updated_at, b.remark, b.coupon_code)
),
decided AS (
    SELECT *, CASE WHEN in_b AND NOT in_c THEN 'none'
                   WHEN NOT in_a THEN CASE WHEN b_is_c THEN 'delete' ELSE 'none' END
                   WHEN NOT in_b THEN CASE WHEN in_c THEN 'none' ELSE 'insert' END
                   WHEN (m_shop_id, m_buyer_id, m_status, m_amount, m_currency, m_province, m_created_at, m_updated_at, m_remark, m_coupon_code) IS DISTINCT FROM
                        (c_shop_id, c_buyer_id, c_status, c_amount, c_currency, c_province, c_created_at, c_updated_at, c_remark, c_coupon_code) THEN 'update'
                   ELSE 'none' END AS action
    FROM states
)
SELECT order_id, action,
       CASE action WHEN 'insert' THEN a_shop_id WHEN 'update' THEN m_shop_id WHEN 'none' THEN c_shop_id END AS shop_id,
       CASE action WHEN 'insert' THEN a_buyer_id WHEN 'update' THEN m_buyer_id WHEN 'none' THEN c_buyer_id END AS buyer_id,
       CASE action WHEN 'insert' THEN a_status WHEN 'update' THEN m_status WHEN 'none' THEN c_status END AS status,
       CASE action WHEN 'insert' THEN a_amount WHEN 'update' THEN m_amount WHEN 'none' THEN c_amount END AS amount,
       CASE action WHEN 'insert' THEN a_currency WHEN 'update' THEN m_currency WHEN 'none' THEN c_currency END AS currency,
       CASE action WHEN 'insert' THEN a_province WHEN 'update' THEN m_province WHEN 'none' THEN c_province END AS province,
       CASE action WHEN 'insert' THEN a_created_at WHEN 'update' THEN m_created_at WHEN 'none' THEN c_created_at END AS created_at,
       CASE action WHEN 'insert' THEN a_updated_at WHEN 'update' THEN m_updated_at WHEN 'none' THEN c_updated_at END AS updated_at,
       CASE action WHEN 'insert' THEN a_remark WHEN 'update' THEN m_remark WHEN 'none' THEN c_remark END AS remark,
       CASE action WHEN 'insert' THEN a_coupon_code WHEN 'update' THEN m_coupon_code WHEN 'none' THEN c_coupon_code END AS coupon_code
FROM decided
