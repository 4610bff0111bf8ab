"""Change-apply rules on hand-built change messages.

Every message, order and value below is made up for the test.
"""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetflow.operators import cdc
from fleetflow.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 1, 0, 0, 0)


def image(order_id, status, amount="10.00", coupon=None):
    row = {"order_id": str(order_id), "shop_id": "7", "buyer_id": None, "status": status,
           "amount": amount, "currency": "CNY", "province": "ZJ",
           "created_at": "2026-05-01 10:00:00", "updated_at": "2026-06-01 10:00:00", "remark": " é "}
    if coupon is not None:
        row["coupon_code"] = coupon
    return row


def envelope(kind, pos, es, rows, site="dc-a", server=1):
    return json.dumps({"id": pos, "database": "shop_00", "table": "orders_0001", "pkNames": ["order_id"],
                       "isDdl": kind == "ALTER", "type": kind, "es": es, "ts": es, "serverId": server,
                       "site": site, "binlog": "bin.000001", "pos": pos, "sql": "",
                       "data": rows, "old": None})


def messages_df(spark, payloads):
    rows = [(0, i, "t", "k", T0.replace(minute=i % 60), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["change_messages"])


def snapshot_df(spark, rows):
    schema = SCHEMAS["order_snapshot"]
    return spark.createDataFrame(rows, schema)


def snap_row(order_id, shard_table, updated_at, status="PAID"):
    from decimal import Decimal
    return (order_id, "shop_00", shard_table, 7, None, status, Decimal("5.00"), "CNY", "ZJ",
            datetime(2026, 5, 1), updated_at, None, datetime(2026, 6, 1, 0, 30))


BASE_MESSAGES = [
    envelope("INSERT", 100, 1_000, [image(1, "CREATED")]),
    envelope("UPDATE", 200, 2_000, [image(1, "PAID")]),
    envelope("DELETE", 300, 3_000, [image(2, "PAID")]),
    envelope("UPDATE", 150, 1_500, [image(2, "SHIPPED")]),       # older than the delete
    envelope("INSERT", 400, 4_000, [image(3, "CREATED", coupon="C1"), image(4, "CREATED")]),
    envelope("DELETE", 500, 5_000, [image(4, "CREATED")]),
    envelope("INSERT", 600, 6_000, [image(4, "PAID")]),          # re-insert after delete
    envelope("ALTER", 50, 500, None),                           # schema change: no rows
    '{"type":"UPDATE","data":[{"order_id":"9"}]',               # truncated: rejected
    envelope("UPDATE", 700, 7_000, []),                         # no row images: rejected
]


def current(spark, payloads, snapshot_rows=()):
    base = cdc.snapshot_base(snapshot_df(spark, list(snapshot_rows)))
    return cdc.apply_changes(base, cdc.change_copies(messages_df(spark, payloads)))


def as_dict(df):
    return {r["order_id"]: r.asDict() for r in df.collect()}


def test_last_change_wins_and_deletes_stay_deleted(spark):
    out = as_dict(current(spark, BASE_MESSAGES))
    assert set(out) == {1, 3, 4}
    assert out[1]["status"] == "PAID"
    assert out[3]["coupon_code"] == "C1"
    assert out[4]["status"] == "PAID"
    assert out[1]["remark"] == " é "


def test_base_rows_keep_latest_copy_and_lose_to_any_change(spark):
    snaps = [snap_row(1, "orders_0001", datetime(2026, 5, 2)),
             snap_row(1, "orders_0009", datetime(2026, 5, 1)),   # stale copy in a wrong shard
             snap_row(8, "orders_0008", datetime(2026, 5, 3)),
             snap_row(8, "orders_0007", datetime(2026, 5, 3))]   # tie: smallest shard wins
    out = as_dict(current(spark, BASE_MESSAGES, snaps))
    assert out[1]["status"] == "PAID" and out[1]["shard_table"] == "orders_0001"
    assert out[8]["shard_table"] == "orders_0007" and out[8]["coupon_code"] is None


def test_rejects_and_ddl_are_separated(spark):
    decoded = cdc.decode_changes(messages_df(spark, BASE_MESSAGES))
    reasons = sorted(r["reason"] for r in decoded.rejects.collect())
    assert reasons == ["no row images", "not a JSON envelope"]
    assert decoded.changes.count() == 8
    ddl = cdc.ddl_changes(messages_df(spark, BASE_MESSAGES)).collect()
    assert len(ddl) == 1 and ddl[0]["pos"] == 50


@settings(max_examples=5, deadline=None)
@given(st.randoms(use_true_random=False), st.lists(st.integers(0, 6), max_size=4))
def test_result_ignores_arrival_order_and_repeats(spark, rnd, repeats):
    payloads = list(BASE_MESSAGES) + [BASE_MESSAGES[i] for i in repeats]
    rnd.shuffle(payloads)
    expected = as_dict(current(spark, BASE_MESSAGES))
    assert as_dict(current(spark, payloads)) == expected


def test_decoded_changes_are_distinct_per_identity(spark):
    payloads = BASE_MESSAGES + BASE_MESSAGES[:3]
    decoded = cdc.decode_changes(messages_df(spark, payloads)).changes
    keys = [tuple(r[k] for k in cdc.CHANGE_KEY) for r in decoded.collect()]
    assert len(keys) == len(set(keys)) == 8
