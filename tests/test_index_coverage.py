"""Index coverage and advice with expected columns and verdicts written by hand, on made-up
statements and indexes."""

import random
from itertools import combinations, permutations

import pytest

from fleetflow.operators.index_advice import Need, chains, index_advice, index_of

INDEXES = [  # instance, schema, table, name, columns, unique
    (1, "s", "inventory", "PRIMARY", ["sku_id"], True),
    (1, "s", "inventory", "idx_sku_qty", ["SKU_ID", "qty"], False),
    (1, "s", "orders_1", "idx_buyer_created", ["buyer_id", "created_at"], False),
    (1, "s", "orders_1", "idx_created", ["created_at"], False),
    (2, "s", "Orders_1", "idx_shop_status", ["shop_id", "status", "created_at"], False),
    (2, "s", "orders_1", "idx_shop_created", ["shop_id", "created_at", "order_id", "status"], False),
    (2, "s", "pays", "idx_order", ["order_id", "pay_no"], False),
    (1, "s", "cart", "idx_note", ["note"], False),
]
# statement: table -> equality, range and read columns, reads all, best index, usable columns, covers
EXPECTED = {
    "select sku_id, qty from inventory where sku_id in (?+) for update": {
        "inventory": ("sku_id", "", "qty sku_id", False, "idx_sku_qty", 1, True)},
    "select * from orders_1 where buyer_id = ? order by created_at desc limit ?": {
        "orders_1": ("buyer_id", "", "buyer_id created_at", True, "idx_buyer_created", 1, False)},
    "select order_id, status from orders_1 where shop_id = ? and created_at >= ? and status in (?+)": {
        "orders_1": ("shop_id status", "created_at", "created_at order_id shop_id status", False,
                     "idx_shop_status", 3, False)},
    "select count(*) from cart where note like ?": {
        "cart": ("", "note", "note", False, "idx_note", 1, True)},
    "select a, sum(amount) as total from cart where note = ? group by b order by total": {
        "cart": ("note", "", "a amount b note", False, "idx_note", 1, False)},
    "update cart set qty = ?, seen = now() where note = ?": {
        "cart": ("note", "", "note qty seen", False, "idx_note", 1, False)},
    "select o.amount, p.pay_no from s.orders_1 o join pays as p on p.order_id = o.order_id where o.buyer_id = ?": {
        "orders_1": ("buyer_id", "", "amount buyer_id order_id", False, "idx_buyer_created", 1, False),
        "pays": ("order_id", "", "order_id pay_no", False, "idx_order", 1, True)},
    "select t.* from unknown t where t.a = ?": {"unknown": ("a", "", "a", True, None, 0, False)},
    "call refresh(?)": {None: ("", "", "", False, None, 0, False)},
}


def serves(index, need):
    n = len(need.equal)
    return set(index[:n]) == need.equal and (need.range is None or index[n:n + 1] == [need.range])


def fewest(needs):
    """The smallest number of indexes, by trying all column orders."""
    columns = sorted({c for need in needs for c in need.columns()})
    served = {frozenset(i for i, need in enumerate(needs) if serves(list(order), need))
              for order in permutations(columns)}
    return next(k for k in range(1, len(needs) + 1)
                if any(len(frozenset().union(*some)) == len(needs) for some in combinations(served, k)))


@pytest.mark.parametrize("seed", range(25))
def test_no_smaller_set_of_indexes_would_do(seed):
    rng = random.Random(seed)
    needs = set()
    while len(needs) < 5:
        equal = frozenset(rng.sample("abcd", rng.randrange(4)))
        after = rng.choice([None, *sorted(set("abcd") - equal)])
        if equal or after:
            needs.add(Need(equal, after))
    needs = sorted(needs, key=str)
    indexes = [index_of(chain) for chain in chains(needs)]
    assert all(any(serves(index, need) for index in indexes) for need in needs)
    assert len(indexes) == fewest(needs)


def test_advice_counts_the_time_behind_each_index(spark):
    coverage = spark.createDataFrame([
        ("h1", "t", ["a"], ["x", "c"], 0), ("h2", "t", ["b", "a"], [], 1), ("h3", "t", ["d"], [], 1),
        ("h4", "t", ["c", "a"], [], 0), ("h4", "u", [], ["z"], 0)],
        "fp_hash string, table_name string, eq_columns array<string>, range_columns array<string>, n_usable int")
    seconds = spark.createDataFrame([(f"h{i}", 10.0 ** i) for i in range(5)], "fp_hash string, total_time_s double")
    found = {(r.table_name, *r.index_columns): (r.n_shapes, r.total_time_s)
             for r in index_advice(coverage, seconds).collect()}
    # (a, c) serves h1, whose first range column is c, and h4
    assert found == {("t", "a", "c"): (2, 10010.0), ("t", "a", "b"): (1, 100.0), ("u", "z"): (1, 10000.0)}
