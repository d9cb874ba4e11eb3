"""The order change feed, promotion results and scheduled runs on small made-up rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.operators.quality import FailedTests, raise_on_failed, with_warnings
from retail_marts.plans import changes, promotions, recommendations
from retail_marts.plans.incremental import run_dates
from retail_marts.plans.staging import stg_sales_orders
from retail_marts.session import shared_root
from retail_marts.sources.raw import RAW_SCHEMAS, RawTables
from support import compare_rows, spark_rows


def _folder(spark):
    return f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"


def _orders(spark, rows):
    """Orders from (id, landing day in January 2025, revenue, deleted, customer, order time, promotion)."""
    return spark.createDataFrame(rows, "id long, day int, price double, deleted boolean, customer string, time string, "
                                       "promo string").select(
        "id", F.concat(F.lit("SO-"), "id").alias("order_number"), F.col("time").alias("order_datetime"),
        F.col("customer").alias("customer_id"), F.lit(None).cast("string").alias("customer_name"),
        F.lit(1).cast("long").alias("number_of_line_items"),
        F.when(F.col("price").isNotNull(), F.array(F.struct(
            F.lit("P").alias("id"), F.lit("x").alias("name"), "price", F.lit(1).cast("long").alias("qty"))))
        .cast(RAW_SCHEMAS["sales_orders"]["ordered_products"].dataType).alias("ordered_products"),
        F.lit(None).cast("array<string>").alias("clicked_items"), F.col("promo").alias("promo_info"),
        (utc_instant(dt.datetime(2025, 1, 1)) + F.make_dt_interval(F.col("day") - 1)).alias("_fivetran_synced"),
        F.col("deleted").alias("_fivetran_deleted"))


def _landing(i, day, price, deleted=None):
    return (i, day, price, deleted, "C1", "2025-01-01", None)


def test_feed_tells_new_edited_deleted_and_returning_orders(spark):
    raw = _orders(spark, [
        _landing(1, 1, 5.0), _landing(1, 2, 5.0),  # lands again unchanged
        _landing(1, 3, 6.0), _landing(1, 4, 6.0, True), _landing(1, 6, 7.0),
        _landing(2, 1, 1.0), _landing(2, 1, 1.0), _landing(2, 2, 1.0), _landing(2, 2, 2.0),  # two rows of one landing
        _landing(3, 1, 9.0, True),  # never seen alive
        _landing(4, 5, None)])  # without items
    got = {(r.run_date.day, r.sales_order_id): (r.change, r.revenue_before, r.revenue_after)
           for r in changes.order_changes(changes.daily_states(raw)).collect()}
    assert got == {(1, 1): ("new", 0.0, 5.0), (3, 1): ("edited", 5.0, 6.0), (4, 1): ("deleted", 6.0, 0.0),
                   (6, 1): ("new", 0.0, 7.0), (1, 2): ("new", 0.0, 1.0), (2, 2): ("edited", 1.0, 3.0),
                   (5, 4): ("new", 0.0, 0.0)}


def test_feed_is_the_same_for_any_loads_and_after_a_stop(spark, odd, monkeypatch):
    raw = RawTables(spark, odd)("sales_orders")
    days = run_dates(raw)
    whole = spark_rows(changes.order_changes(changes.daily_states(raw)).select(*changes.COLUMNS))
    feed = changes.OrderChangeFeed(spark, _folder(spark))
    assert feed.read() is None
    feed.load(raw, days[len(days) // 3])

    write = changes.replace_partitions

    def stopped(*args):
        write(*args)
        raise RuntimeError("stopped before the log")
    monkeypatch.setattr(changes, "replace_partitions", stopped)
    with pytest.raises(RuntimeError):
        feed.load(raw, days[len(days) // 2])
    monkeypatch.setattr(changes, "replace_partitions", write)
    assert feed.load(raw, days[-2]) and feed.load(raw, days[-1]) and not feed.load(raw, days[-1])
    assert compare_rows(spark_rows(feed.read()), whole) is None


def test_promotions_win_customers_by_their_first_orders(spark):
    a, b = '{"code": "A"}', '{"code": "a"}'
    raw = _orders(spark, [
        (1, 1, 10.0, None, "C1", "2025-01-01", a), (2, 1, 5.0, None, "C1", "2025-01-01", b),  # both codes win C1
        (3, 1, 7.0, None, "C1", "2025-01-02", None), (4, 1, 1.0, None, "C2", "2025-01-03", None),
        (5, 1, 2.0, None, "C2", "2025-01-04", a), (6, 1, 3.0, None, "C0000000000", "2025-01-01", a),
        (7, 1, 4.0, None, None, "2025-01-01", "not json"), (8, 1, None, None, "C3", "never", a),
        (9, 1, 50.0, None, "C4", "2025-01-01", a), (9, 2, 50.0, True, "C4", "2025-01-01", a)])  # deleted later
    got = {r.promo_code: tuple(r)[1:] for r in promotions.promotion_performance(
        stg_sales_orders(promotions.current_orders(raw))).collect()}
    assert got == {"A": (4, 15.0, 3.75, 1, 7.0), "a": (1, 5.0, 5.0, 1, 7.0), None: (3, 12.0, 4.0, 1, 2.0)}


def test_only_tests_that_are_no_warnings_fail_a_run(spark):
    report = spark.createDataFrame([("t", "a", "unique", 2, "fail"), ("t", "b", "unique", 0, "pass")],
                                   "table_name string, column_name string, test_name string, failures long, status string")
    with pytest.raises(FailedTests):
        raise_on_failed(with_warnings(report, [("t", "b", "unique")]))
    softened = with_warnings(report, [("t", "a", "unique"), ("t", "b", "unique")])
    raise_on_failed(softened)
    assert [r.status for r in softened.orderBy("column_name").collect()] == ["warn", "pass"]


def test_customers_are_scored_in_more_tasks_the_more_lines_there_are(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_LINES", 10)
    items = spark.range(400).selectExpr("id div 2 as sales_order_id", "concat('C', id div 4) as customer_id",
                                        "concat('P', id % 7) as product_id")
    assert recommendations.product_recommendations(items).rdd.getNumPartitions() == 41


def test_recommendations_skip_owned_products_and_break_ties_by_id(spark):
    orders = {1: ("C1", "ab"), 2: ("C2", "bc"), 3: ("C2", "bd"), 4: ("C3", "a"), 5: (None, "bd"), 6: ("C4", "z")}
    items = spark.createDataFrame([(o, customer, p) for o, (customer, held) in orders.items() for p in held] * 2,
                                  "sales_order_id long, customer_id string, product_id string")
    got = {(r.customer_id, r.rank): (r.product_id, r.score)
           for r in recommendations.product_recommendations(items).collect()}
    one, two = 1000000 // 105, 2000000 // 104  # 5 orders hold a or b, 4 hold b or d
    assert got == {("C1", 1): ("d", two), ("C1", 2): ("c", 1000000 // 104), ("C2", 1): ("a", one), ("C3", 1): ("b", one)}
