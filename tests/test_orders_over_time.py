"""Baskets, restated months, tiers, segment movements and the repaired fact on small made-up rows."""

import datetime as dt
import uuid
from itertools import combinations

import pytest
from retail_marts.plans import baskets, core, loyalty
from retail_marts.session import shared_root

UTC = dt.timezone.utc


def _folder(spark):
    return f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"


@pytest.mark.parametrize("block", [3, 200])
def test_pairs_of_a_huge_order_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", block)
    size = 40 if block == 3 else 1500  # the second has blocks of usual size
    orders = {1: [f"p{i}" for i in range(size)], 2: ["p1", "p2", "é", "p1"], 3: ["p2", None], 4: [None], 5: ["Z", "a"]}
    items = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held],
                                  "sales_order_id long, product_id string")
    held = {o: {p for p in products if p} for o, products in orders.items()}
    held = {o: products for o, products in held.items() if products}
    together = {}
    for products in held.values():
        for pair in combinations(sorted(products, key=str.encode), 2):
            together[pair] = together.get(pair, 0) + 1
    got = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(items).collect()}
    assert {pair: r.orders_together for pair, r in got.items()} == together
    row = got["p1", "p2"]
    assert (row.orders_a, row.orders_b) == (2, 3) and row.lift == pytest.approx(2 * 4 / (2 * 3))


def _order(i, time, landed, revenue, deleted=None):
    return (i, f"SO-{i}", time, "C0000000001", None, 1, [("P", "x", revenue, 1)], None, None, landed, deleted)


def test_tiers_with_ties_and_missing_thresholds(spark):
    segments = spark.createDataFrame(
        [("B", 10, None, None), ("A", 10, None, None), ("GOLD", 50, dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)),
         ("GOLD", 100, dt.datetime(2021, 1, 1), None), ("TRIAL", None, None, None), ("SOON", 5, dt.datetime(2027, 1, 1), None)],
        "loyalty_segment_id string, unit_threshold long, valid_from timestamp, valid_to timestamp")
    customers = spark.createDataFrame(
        [("1", "B", 10), ("2", "GOLD", 99), ("3", "A", 100), ("4", "A", 9), ("5", "TRIAL", 60), ("6", "gold", 100),
         ("7", "A", None), ("8", None, 4)], "customer_business_key string, loyalty_segment string, units_purchased long")
    got = {r.customer_business_key: (r.earned_segment, r.verdict)
           for r in loyalty.loyalty_tier_review(customers, segments).collect()}
    assert got == {"1": ("A", "keep"), "2": ("A", "downgrade"), "3": ("GOLD", "upgrade"), "4": (None, "downgrade"),
                   "5": ("A", "unknown"), "6": ("GOLD", "unknown"), "7": (None, "unknown"), "8": (None, "unknown")}


def test_segment_movements_carry_over_from_run_to_run(spark, odd):
    rows = loyalty.loyalty_segment_movements_job(spark, odd).collect()
    runs = sorted({r.run_at for r in rows})

    def count(run, but):
        return sum(r.customer_rows for r in rows if r.run_at == run and r.movement != but)

    assert len(runs) == 3
    for before, after in zip(runs, runs[1:]):
        assert count(before, "left") == count(after, "joined")
