"""Streaming jobs over a landing folder built from the smallest tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from retail_marts.session import shared_root
from retail_marts.sources.raw import RAW_SCHEMAS, RawTables
from retail_marts.streaming import margin


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _land(spark, location, table, landing, months=None):
    """Write the table's rows into ``landing``, one file per sync month, oldest first."""
    raw = RawTables(spark, location)(table).select(*RAW_SCHEMAS[table].fieldNames())
    keyed = raw.withColumn("_m", F.year("_fivetran_synced") * 100 + F.month("_fivetran_synced"))
    all_months = [r[0] for r in keyed.select("_m").distinct().orderBy("_m").collect()]
    for m in (months if months is not None else all_months):
        keyed.where(F.col("_m") == m).drop("_m").coalesce(1).write.mode("append").parquet(landing)
    return all_months


@pytest.fixture(scope="module")
def landing(spark, sf001):
    path = _folder(spark, "landing")
    _land(spark, sf001, "sales_orders", path)
    return path


def _order(number, placed, synced, price):
    """A made-up order of one product."""
    return (number, f"SO-{number}", placed, "C0000000001", None, 1, [("P", "x", price, 1)], None, None, synced, None)


def test_state_is_cut_by_cores_not_by_the_usual_partitions(spark):
    orders, costs, folder = (_folder(spark, name) for name in ("few_orders", "few_costs", "few"))
    for table, path in (("ret_orders", orders), ("ret_order_costs", costs)):
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(path)
    usual, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    many = str(2 * cores + 5)
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        margin.stream_order_costs(spark, orders, costs, folder)
        assert spark.conf.get("spark.sql.shuffle.partitions") == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = f"{folder.removeprefix('file:')}/_checkpoint/state/0"
    assert len([part for part in os.listdir(state) if part.isdigit()]) == 2 * cores
