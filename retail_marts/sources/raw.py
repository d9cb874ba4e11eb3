"""Raw retail tables as the replication service lands them.

Every raw table carries ``_fivetran_synced`` (landing time) and
``_fivetran_deleted`` (soft delete flag). :class:`RawTables` reads them from a
configurable location: a folder holding one Parquet dataset per table
(``<location>/<name>.parquet``) or, with no location, the session catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.functions.timestamps import utc_instant
from retail_marts.operators.nested import ITEM_SCHEMA

_TS = T.TimestampType()
_SYNC = [T.StructField("_fivetran_synced", _TS), T.StructField("_fivetran_deleted", T.BooleanType())]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + _SYNC)


_CUSTOMER_FIELDS = (
    ("id", T.LongType()), ("customer_id", T.StringType()), ("customer_name", T.StringType()),
    ("loyalty_segment", T.StringType()), ("street", T.StringType()), ("number", T.StringType()),
    ("unit", T.StringType()), ("city", T.StringType()), ("district", T.StringType()),
    ("region", T.StringType()), ("state", T.StringType()), ("postcode", T.StringType()),
)

#: Declared schemas of the raw tables (used for streams, which cannot infer).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        *_CUSTOMER_FIELDS, ("lat", T.DoubleType()), ("lon", T.DoubleType()),
        ("ship_to_address", T.StringType()), ("tax_code", T.StringType()),
        ("tax_id", T.StringType()), ("units_purchased", T.LongType()),
        ("valid_from", _TS), ("valid_to", _TS)),
    "loyalty_segments": _schema(
        ("loyalty_segment_id", T.StringType()), ("loyalty_segment_description", T.StringType()),
        ("unit_threshold", T.LongType()), ("valid_from", _TS), ("valid_to", _TS)),
    "customer_extracts": T.StructType(
        [T.StructField("extract_at", _TS)]
        + [T.StructField(n, t) for n, t in _CUSTOMER_FIELDS]
        + [T.StructField("units_purchased", T.LongType())] + _SYNC),
    "sales_orders": _schema(
        ("id", T.LongType()), ("order_number", T.StringType()),
        ("order_datetime", T.StringType()), ("customer_id", T.StringType()),
        ("customer_name", T.StringType()), ("number_of_line_items", T.LongType()),
        ("ordered_products", ITEM_SCHEMA), ("clicked_items", T.ArrayType(T.StringType())),
        ("promo_info", T.StringType())),
    "ret_customers": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("company_name", T.StringType()),
        ("email", T.StringType()), ("region", T.StringType()),
        ("customer_start_date", T.DateType())),
    "ret_orders": _schema(
        ("id", T.LongType()), ("order_user_id", T.LongType()), ("amount", T.DecimalType(18, 2)),
        ("status", T.StringType()), ("cancel_return_reason", T.StringType()),
        ("created_at", _TS)),
    "ret_order_costs": _schema(("order_id", T.LongType()), ("cost_of_goods", T.DecimalType(18, 2))),
    "ret_tickets": _schema(
        ("id", T.LongType()), ("ticket_user_id", T.LongType()), ("issue_type", T.StringType()),
        ("status", T.StringType()), ("created_at", _TS)),
}

#: The six sources the platform stages (customer_extracts feeds only history).
SOURCE_TABLES = ("customers", "loyalty_segments", "sales_orders",
                 "ret_customers", "ret_orders", "ret_tickets")


def source_scan(spark: SparkSession, location: str | None, name: str) -> DataFrame:
    """Read one raw table from ``location`` (a folder of Parquet datasets) or,
    when ``location`` is None, from the session catalog."""
    if location is None:
        return spark.table(name)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw retail tables at one location, read lazily on each access.

    All source times are UTC; creating one pins the session to the settings
    the pipelines assume (UTC wall clock, ANSI casts, adaptive execution).
    With ``landed_by``, only rows that had landed by then are seen."""

    def __init__(self, spark: SparkSession, location: str | None, landed_by: dt.datetime | None = None):
        from retail_marts.session import apply_settings
        apply_settings(spark)
        self.spark = spark
        self.location = location
        self.landed_by = landed_by

    def __call__(self, name: str) -> DataFrame:
        table = source_scan(self.spark, self.location, name)
        if self.landed_by is None:
            return table
        return table.where(F.col("_fivetran_synced") <= utc_instant(self.landed_by))

    def path(self, name: str) -> str:
        if self.location is None:
            raise ValueError("catalog sources have no path")
        return f"{self.location.rstrip('/')}/{name}.parquet"
