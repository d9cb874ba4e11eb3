"""The B2B margin stream gives the same for any landing order, on small made-up rows."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from retail_marts.session import shared_root
from retail_marts.sources.raw import RAW_SCHEMAS
from retail_marts.streaming.margin import order_margins, stream_order_costs

START = dt.datetime(2025, 1, 1)

#: (id, amount, hours after the start, deleted)
ORDERS = [(1, 100, 0, None), (2, 100, 0, None), (3, 0, 1, None), (4, -10, 2, None), (5, 50, 3, True),
          (6, None, 4, None), (7, 80, 400, None), (8, 100, 900, None), (9, 10, 901, False)]
COSTS = [(7, 30, 279, None), (1, 40, 120, None), (2, 40, 121, None), (3, 5, 122, None), (4, 5, 2, None),
         (5, 1, 3, None), (6, 1, 4, None), (8, 0, 899, None), (99, 1, 900, None)]
#: cost_landed, gross_margin, gross_margin_pct, margin_warning
EXPECTED = {1: (True, 60, 60.0, False), 2: (False, None, None, False), 3: (False, None, None, False),
            4: (True, -15, 150.0, True), 6: (True, None, None, False), 7: (False, None, None, False),
            8: (True, 100, 100.0, False), 9: (False, None, None, False)}


def _land(spark, rows, table, path):
    def money(value):
        return None if value is None else Decimal(value)
    made = [(i, *((None, money(v), None, None, None) if table == "ret_orders" else (money(v),)),
             START + dt.timedelta(hours=hours), deleted) for i, v, hours, deleted in rows]
    spark.createDataFrame(made, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("steps", [
    [(0, 999)], [(0, 3), (3, 300), (300, 999)]], ids=["at once", "in three steps"])
@pytest.mark.parametrize("ahead", ["together", "orders"])
def test_margins_are_the_same_for_any_landing(spark, steps, ahead):
    folder = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    orders, costs = f"{folder}/orders", f"{folder}/costs"
    if ahead == "orders":
        _land(spark, ORDERS, "ret_orders", orders)
    for low, high in steps:
        if ahead == "together":
            _land(spark, [r for r in ORDERS if low <= r[2] < high], "ret_orders", orders)
        _land(spark, [r for r in COSTS if low <= r[2] < high], "ret_order_costs", costs)
        matched = stream_order_costs(spark, orders, costs, folder)
    stream_order_costs(spark, orders, costs, folder)  # a restart with nothing new
    rows = order_margins(spark, orders, matched).collect()
    assert len(rows) == len(EXPECTED)
    assert {r.order_id: (r.cost_landed, r.gross_margin, r.gross_margin_pct, r.margin_warning) for r in rows} == EXPECTED
