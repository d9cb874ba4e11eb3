"""Staging models: one per raw table. Drop soft-deleted rows, then type and
rename the columns in a single projection. Staged tables are published as
views, never copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.functions.timestamps import normalize_timestamp_of
from retail_marts.operators.cleaning import cast_rename, drop_soft_deleted
from retail_marts.operators.nested import ITEM_SCHEMA, json_text_schema
from retail_marts.plans.sqlref import with_ctes
from retail_marts.sources.raw import RawTables
from retail_marts.sources.sinks import view_sink


def stg_customers(raw: DataFrame) -> DataFrame:
    """B2C customer versions; ``id`` becomes ``customer_id`` and the raw business
    key ``customer_id`` becomes ``customer_business_key``."""
    return cast_rename(drop_soft_deleted(raw), {
        "customer_id": ("id", "bigint"),
        "customer_business_key": ("customer_id", "string"),
        "customer_name": ("customer_name", "string"),
        "loyalty_segment": ("loyalty_segment", "string"),
        "street": ("street", "string"),
        "street_number": ("number", "string"),
        "unit": ("unit", "string"),
        "city": ("city", "string"),
        "district": ("district", "string"),
        "region": ("region", "string"),
        "state": ("state", "string"),
        "postcode": ("postcode", "string"),
        "latitude": ("lat", "double"),
        "longitude": ("lon", "double"),
        "ship_to_address": ("ship_to_address", "string"),
        "tax_code": ("tax_code", "string"),
        "tax_id": ("tax_id", "string"),
        "units_purchased": ("units_purchased", "bigint"),
        "valid_from": ("valid_from", "timestamp"),
        "valid_to": ("valid_to", "timestamp"),
        "_fivetran_synced": ("_fivetran_synced", "timestamp"),
    })


def stg_loyalty_segments(raw: DataFrame) -> DataFrame:
    """Loyalty segments, not de-duplicated: an id that occurs twice stays twice."""
    return cast_rename(drop_soft_deleted(raw), {
        "loyalty_segment_id": ("loyalty_segment_id", "string"),
        "loyalty_segment_description": ("loyalty_segment_description", "string"),
        "unit_threshold": ("unit_threshold", "bigint"),
        "valid_from": ("valid_from", "timestamp"),
        "valid_to": ("valid_to", "timestamp"),
        "_fivetran_synced": ("_fivetran_synced", "timestamp"),
    })


def stg_ret_customers(raw: DataFrame) -> DataFrame:
    """B2B accounts."""
    return cast_rename(drop_soft_deleted(raw), {
        "ret_customer_id": ("id", "bigint"),
        "contact_name": ("name", "string"),
        "company_name": ("company_name", "string"),
        "email": ("email", "string"),
        "region": ("region", "string"),
        "customer_start_date": ("customer_start_date", "date"),
        "_fivetran_synced": ("_fivetran_synced", "timestamp"),
    })


def stg_ret_orders(raw: DataFrame) -> DataFrame:
    """B2B orders with the amount as exact ``decimal(18,2)``."""
    return cast_rename(drop_soft_deleted(raw), {
        "order_id": ("id", "bigint"),
        "ret_customer_id": ("order_user_id", "bigint"),
        "order_amount": ("amount", "decimal(18,2)"),
        "order_status": ("status", "string"),
        "cancel_return_reason": ("cancel_return_reason", "string"),
        "created_at": ("created_at", "timestamp"),
        "_fivetran_synced": ("_fivetran_synced", "timestamp"),
    })


def stg_ret_tickets(raw: DataFrame) -> DataFrame:
    """B2B support tickets."""
    return cast_rename(drop_soft_deleted(raw), {
        "ticket_id": ("id", "bigint"),
        "ret_customer_id": ("ticket_user_id", "bigint"),
        "issue_type": ("issue_type", "string"),
        "ticket_status": ("status", "string"),
        "created_at": ("created_at", "timestamp"),
        "_fivetran_synced": ("_fivetran_synced", "timestamp"),
    })


def typed_payload(raw: DataFrame, col: str = "ordered_products"):
    """The payload column with its declared type, whether it lands nested or as JSON text."""
    dtype = raw.schema[col].dataType
    if isinstance(dtype, T.StringType):
        # Fields are read as text first, so that quoted numbers keep their values.
        fields = {f.name: (f.name, "string") for f in ITEM_SCHEMA.elementType}
        return F.from_json(F.col(col), json_text_schema(fields)).cast(ITEM_SCHEMA)
    return F.col(col).cast(ITEM_SCHEMA)


def stg_sales_orders(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """E-commerce orders with ``order_datetime`` normalised to a timestamp and the
    payloads (``ordered_products``, ``clicked_items``, ``promo_info``) untouched;
    ``extra`` columns of ``raw`` are carried along."""
    return cast_rename(drop_soft_deleted(raw), {
        "sales_order_id": ("id", "bigint"),
        "order_number": ("order_number", "string"),
        "order_datetime": (normalize_timestamp_of(raw.schema["order_datetime"].dataType,
                                                  "order_datetime"), None),
        "customer_id": ("customer_id", "string"),
        "customer_name": ("customer_name", "string"),
        "number_of_line_items": ("number_of_line_items", "bigint"),
        "ordered_products": (typed_payload(raw), None),
        "clicked_items": ("clicked_items", None),
        "promo_info": ("promo_info", None),
        "_fivetran_synced": ("_fivetran_synced", "timestamp"),
        **{name: (name, None) for name in extra},
    })


class Staged:
    """The staged models over one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def customers(self) -> DataFrame:
        return stg_customers(self.raw("customers"))

    def loyalty_segments(self) -> DataFrame:
        return stg_loyalty_segments(self.raw("loyalty_segments"))

    def ret_customers(self) -> DataFrame:
        return stg_ret_customers(self.raw("ret_customers"))

    def ret_orders(self) -> DataFrame:
        return stg_ret_orders(self.raw("ret_orders"))

    def ret_tickets(self) -> DataFrame:
        return stg_ret_tickets(self.raw("ret_tickets"))

    def sales_orders(self) -> DataFrame:
        return stg_sales_orders(self.raw("sales_orders"))

    def publish_views(self, prefix: str = "stg_") -> dict[str, DataFrame]:
        """Publish every staged model as a temporary view named ``stg_<table>``."""
        return {name: view_sink(getattr(self, name)(), f"{prefix}{name}")
                for name in ("customers", "loyalty_segments", "ret_customers",
                             "ret_orders", "ret_tickets", "sales_orders")}


def staged(spark: SparkSession, location: str | None) -> Staged:
    return Staged(RawTables(spark, location))


def stg_customers_job(spark: SparkSession, location: str) -> DataFrame:
    return view_sink(staged(spark, location).customers(), "stg_customers")


def stg_loyalty_segments_job(spark: SparkSession, location: str) -> DataFrame:
    return view_sink(staged(spark, location).loyalty_segments(), "stg_loyalty_segments")


def stg_ret_customers_job(spark: SparkSession, location: str) -> DataFrame:
    return view_sink(staged(spark, location).ret_customers(), "stg_ret_customers")


def stg_ret_orders_job(spark: SparkSession, location: str) -> DataFrame:
    return view_sink(staged(spark, location).ret_orders(), "stg_ret_orders")


def stg_ret_tickets_job(spark: SparkSession, location: str) -> DataFrame:
    return view_sink(staged(spark, location).ret_tickets(), "stg_ret_tickets")


def stg_sales_orders_job(spark: SparkSession, location: str) -> DataFrame:
    return view_sink(staged(spark, location).sales_orders(), "stg_sales_orders")


# ---------------------------------------------------------------- the same in SQL
# Staging as SQL common table expressions over the raw tables (DuckDB dialect,
# session time zone UTC).

_LIVE = "_fivetran_deleted IS DISTINCT FROM true"
_ISO = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?)?"

#: SQL form of normalize_timestamp for a text column ``s``.
NORMALIZE_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({s}, '" + _ISO + "') "
    "THEN CAST(try_cast({s} AS TIMESTAMPTZ) AS TIMESTAMP) "
    "WHEN regexp_full_match({s}, '\\d+') "
    "THEN make_timestamp(try_cast({s} AS BIGINT) * CAST(1000000 AS BIGINT)) END")

STAGING_SQL = [
    ("stg_customers", f"""
SELECT CAST(id AS BIGINT) AS customer_id, customer_id AS customer_business_key, customer_name,
       loyalty_segment, street, number AS street_number, unit, city, district, region, state,
       postcode, lat AS latitude, lon AS longitude, ship_to_address, tax_code, tax_id,
       units_purchased, CAST(valid_from AS TIMESTAMP) AS valid_from,
       CAST(valid_to AS TIMESTAMP) AS valid_to,
       CAST(_fivetran_synced AS TIMESTAMP) AS _fivetran_synced
FROM customers WHERE {_LIVE}"""),
    ("stg_loyalty_segments", f"""
SELECT loyalty_segment_id, loyalty_segment_description, unit_threshold,
       CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to,
       CAST(_fivetran_synced AS TIMESTAMP) AS _fivetran_synced
FROM loyalty_segments WHERE {_LIVE}"""),
    ("stg_ret_customers", f"""
SELECT id AS ret_customer_id, name AS contact_name, company_name, email, region,
       customer_start_date, CAST(_fivetran_synced AS TIMESTAMP) AS _fivetran_synced
FROM ret_customers WHERE {_LIVE}"""),
    ("stg_ret_orders", f"""
SELECT id AS order_id, order_user_id AS ret_customer_id,
       CAST(amount AS DECIMAL(18,2)) AS order_amount, status AS order_status,
       cancel_return_reason, CAST(created_at AS TIMESTAMP) AS created_at,
       CAST(_fivetran_synced AS TIMESTAMP) AS _fivetran_synced
FROM ret_orders WHERE {_LIVE}"""),
    ("stg_ret_tickets", f"""
SELECT id AS ticket_id, ticket_user_id AS ret_customer_id, issue_type, status AS ticket_status,
       CAST(created_at AS TIMESTAMP) AS created_at,
       CAST(_fivetran_synced AS TIMESTAMP) AS _fivetran_synced
FROM ret_tickets WHERE {_LIVE}"""),
    ("stg_sales_orders", f"""
SELECT id AS sales_order_id, order_number,
       {NORMALIZE_TIMESTAMP_SQL.replace("{s}", "order_datetime")} AS order_datetime,
       customer_id, customer_name, number_of_line_items, ordered_products, clicked_items,
       promo_info, CAST(_fivetran_synced AS TIMESTAMP) AS _fivetran_synced
FROM sales_orders WHERE {_LIVE}"""),
]

STG_CUSTOMERS_SQL = with_ctes(STAGING_SQL, "SELECT * FROM stg_customers")
STG_LOYALTY_SEGMENTS_SQL = with_ctes(STAGING_SQL, "SELECT * FROM stg_loyalty_segments")
STG_RET_CUSTOMERS_SQL = with_ctes(STAGING_SQL, "SELECT * FROM stg_ret_customers")
STG_RET_ORDERS_SQL = with_ctes(STAGING_SQL, "SELECT * FROM stg_ret_orders")
STG_RET_TICKETS_SQL = with_ctes(STAGING_SQL, "SELECT * FROM stg_ret_tickets")
STG_SALES_ORDERS_SQL = with_ctes(STAGING_SQL, "SELECT * FROM stg_sales_orders")
