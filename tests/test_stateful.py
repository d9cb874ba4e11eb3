"""Stored, run-by-run jobs: incremental fact loads, the refreshed daily
aggregate and the SCD2 customer history."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from retail_marts.plans import incremental as inc
from retail_marts.plans.finance import fct_daily_revenue
from retail_marts.session import shared_root
from retail_marts.sources.raw import RawTables
from replay import replay_incremental
from support import compare_rows, spark_rows


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_incremental_equals_day_by_day_replay(spark, sf001):
    raw = RawTables(spark, sf001)("sales_orders")
    store, _ = inc.load_incrementally(spark, raw, _folder(spark, "inc"))
    assert compare_rows(spark_rows(store.read()), replay_incremental(sf001)) is None


def test_daily_commits_equal_one_catch_up(spark, sf001):
    raw = RawTables(spark, sf001)("sales_orders")
    dates = inc.run_dates(raw)
    cutoff = dates[7]
    head = raw.where(F.col("_fivetran_synced") < F.lit(cutoff + dt.timedelta(days=1)))
    daily, _ = inc.load_incrementally(spark, head, _folder(spark, "daily"), per="day")
    once, _ = inc.load_incrementally(spark, head, _folder(spark, "once"), per="all")
    assert daily.runs().count() == 8
    assert compare_rows(spark_rows(daily.read()), spark_rows(once.read())) is None


def test_rerun_without_new_rows_changes_nothing(spark, sf001):
    raw = RawTables(spark, sf001)("sales_orders")
    store, _ = inc.load_incrementally(spark, raw, _folder(spark, "rerun"))
    before = spark_rows(store.read())
    last = inc.run_dates(raw)[-1]
    assert inc.merge_runs(store, raw, last) is None
    assert compare_rows(spark_rows(store.read()), before) is None


def test_refreshed_daily_revenue_equals_rebuild(spark, sf001):
    raw = RawTables(spark, sf001)("sales_orders")
    store, daily = inc.load_incrementally(spark, raw, _folder(spark, "refresh"), per="quarter",
                                          refresh_daily=True)
    rebuilt = fct_daily_revenue(store.read())
    assert compare_rows(spark_rows(daily.read()), spark_rows(rebuilt)) is None


def test_reconcile_rewrites_only_differing_months(spark, sf001):
    from retail_marts.plans.core import FCT_SALES_SQL, core
    from support import assert_matches_sql
    raw = RawTables(spark, sf001)("sales_orders")
    store, _ = inc.load_incrementally(spark, raw, _folder(spark, "reconcile"))
    rebuilt = core(spark, sf001).fct_sales()
    months = inc.reconcile_with_rebuild(store, rebuilt)
    assert months
    assert_matches_sql(store.read(), FCT_SALES_SQL, sf001)
    assert inc.reconcile_with_rebuild(store, rebuilt) == []


def test_refresh_after_a_first_run_without_lines(spark, sf001):
    # A made-up first day whose only order has an empty payload: the first run
    # stores nothing, later runs filter on the 1900 floor.
    raw = RawTables(spark, sf001)("sales_orders")
    first = raw.limit(1).withColumn("_fivetran_synced", F.lit("2023-06-01 00:00:00").cast("timestamp")) \
        .withColumn("ordered_products", F.array().cast(raw.schema["ordered_products"].dataType))
    both = raw.unionByName(first)
    store, daily = inc.load_incrementally(spark, both, _folder(spark, "empty_first"), per="year",
                                          refresh_daily=True)
    assert compare_rows(spark_rows(daily.read()),
                        spark_rows(fct_daily_revenue(store.read()))) is None
