WITH {{orders_as_of}}
SELECT * EXCLUDE (shard_db, shard_table) FROM orders_as_of
