-- Row hashes of the current orders table: the first 15 hex digits of the MD5 of the
-- row's canonical text, as an integer.
{{orders_as_of}},
row_text AS (
    SELECT order_id, concat_ws('|',
        CASE WHEN order_id IS NULL THEN 'N' ELSE length(CAST(order_id AS VARCHAR)) || ':' || CAST(order_id AS VARCHAR) END,
        CASE WHEN shard_db IS NULL THEN 'N' ELSE length(shard_db) || ':' || shard_db END,
        CASE WHEN shard_table IS NULL THEN 'N' ELSE length(shard_table) || ':' || shard_table END,
        CASE WHEN shop_id IS NULL THEN 'N' ELSE length(CAST(shop_id AS VARCHAR)) || ':' || CAST(shop_id AS VARCHAR) END,
        CASE WHEN buyer_id IS NULL THEN 'N' ELSE length(CAST(buyer_id AS VARCHAR)) || ':' || CAST(buyer_id AS VARCHAR) END,
        CASE WHEN status IS NULL THEN 'N' ELSE length(status) || ':' || status END,
        CASE WHEN amount IS NULL THEN 'N' ELSE length(CAST(amount AS VARCHAR)) || ':' || CAST(amount AS VARCHAR) END,
        CASE WHEN currency IS NULL THEN 'N' ELSE length(currency) || ':' || currency END,
        CASE WHEN province IS NULL THEN 'N' ELSE length(province) || ':' || province END,
        CASE WHEN created_at IS NULL THEN 'N' ELSE '26:' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') END,
        CASE WHEN updated_at IS NULL THEN 'N' ELSE '26:' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END,
        CASE WHEN remark IS NULL THEN 'N' ELSE length(remark) || ':' || remark END,
        CASE WHEN coupon_code IS NULL THEN 'N' ELSE length(coupon_code) || ':' || coupon_code END) AS t
    FROM current_orders
),
row_hashes AS (
    SELECT order_id, CAST(CAST('0x' || substr(md5(t), 1, 15) AS BIGINT) AS DECIMAL(38,0)) AS h FROM row_text
)
