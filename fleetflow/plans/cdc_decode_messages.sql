WITH {{decoded_changes}}
SELECT server_id, site, binlog, pos, row_index, op, commit_ts, db_name, table_name, order_id,
       shop_id, buyer_id, status, amount, currency, province, created_at, updated_at, remark,
       coupon_code
FROM changes
