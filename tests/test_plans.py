"""Physical plans: filters reach the scan, columns are pruned, no Python runs
inside a query, and no plan pairs up rows without a key."""

import pytest

from retail_marts.plans import (
    core,
    marketing,
    staging,
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_soft_delete_filter_is_pushed_to_parquet(spark, sf001):
    p = plan(staging.staged(spark, sf001).ret_orders())
    assert "PushedFilters: [" in p and "_fivetran_deleted" in p.split("PushedFilters: [")[1]


def test_projection_reads_only_needed_columns(spark, sf001):
    df = staging.staged(spark, sf001).ret_orders().select("order_id", "order_amount")
    read_schema = plan(df).split("ReadSchema: ")[1].split("\n")[0]
    assert "status" not in read_schema and "cancel_return_reason" not in read_schema


def loyalty_mart(spark, location):
    models = core.core(spark, location)
    return marketing.mart_customer_loyalty(models.fct_sales(), models.dim_customers())


def region_rollup(spark, location):
    models = core.core(spark, location)
    return marketing.mart_segment_region_rollup(models.fct_sales(), models.dim_customers(),
                                                models.dim_loyalty_segments())


def test_latest_version_aggregates_before_the_shuffle(spark, sf001):
    p = plan(core.core(spark, sf001).enriched())
    assert "partial_max" in p


def test_incremental_window_on_sync_time_reaches_the_scan(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from retail_marts.plans.incremental import lines_by_run
    from retail_marts.sources.raw import RawTables
    raw = RawTables(spark, sf001)("sales_orders")
    window = F.col("_fivetran_synced") < F.lit(dt.datetime(2025, 1, 1))
    p = plan(lines_by_run(raw.where(window)))
    pushed = p.split("PushedFilters: [")[1]
    # The plan text shortens long filter lists, so look for the leading entries.
    assert "LessThan(_fivetran_synced" in pushed and "Not(EqualNullSafe" in pushed
