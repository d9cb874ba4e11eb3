"""Core models: current customers, flattened order lines, the contracted
dimensions and facts.

Joins to dimension tables carry no broadcast hint. The planner broadcasts a
side only when its measured size is under the broadcast threshold (file size
at planning, shuffle statistics under adaptive execution), so a dimension
that outgrows memory falls back to a shuffle join on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.columns import (
    line_revenue,
    non_blank_flag,
    open_flag,
    status_flag,
    surrogate_key,
)
from retail_marts.operators.contracts import Contract
from retail_marts.operators.dedup import latest_per_key
from retail_marts.operators.joins import lookup_left_join
from retail_marts.operators.nested import ITEM_FIELDS, explode_items, explode_json_items
from retail_marts.plans.sqlref import with_ctes
from retail_marts.plans.staging import STAGING_SQL, Staged, staged
from retail_marts.session import job_folder
from retail_marts.sources.sinks import table_sink

# ---------------------------------------------------------------- contracts

DIM_CUSTOMERS = Contract(
    table="dim_customers",
    columns=(("customer_id", "bigint"), ("customer_business_key", "string"),
             ("customer_name", "string"), ("loyalty_segment", "string"),
             ("loyalty_segment_description", "string"), ("region", "string"),
             ("state", "string"), ("city", "string"), ("units_purchased", "bigint"),
             ("unit_threshold", "bigint")),
    required=("customer_id", "customer_business_key"),
    primary_key=("customer_business_key",),
    description="Current version of each B2C customer with loyalty segment attributes.",
    column_descriptions={
        "customer_id": "Row id of the customer version in the source system.",
        "customer_business_key": "Business key of the customer, as sales orders refer to it.",
        "loyalty_segment": "Loyalty segment code as stored on the customer.",
        "units_purchased": "Lifetime units bought, as the source system counts them.",
        "unit_threshold": "Units needed to qualify for the customer's segment.",
    },
)

DIM_LOYALTY_SEGMENTS = Contract(
    table="dim_loyalty_segments",
    columns=(("loyalty_segment_id", "string"), ("loyalty_segment_description", "string"),
             ("unit_threshold", "bigint")),
    required=("loyalty_segment_id",),
    primary_key=("loyalty_segment_id",),
    description="Live loyalty segments with their unit thresholds.",
)

FCT_SALES = Contract(
    table="fct_sales",
    columns=(("sales_order_line_id", "string"), ("sales_order_id", "bigint"),
             ("order_number", "string"), ("customer_id", "string"),
             ("product_id", "string"), ("product_name", "string"),
             ("order_datetime", "timestamp"), ("unit_price", "double"),
             ("quantity", "bigint"), ("line_revenue", "double")),
    required=("sales_order_line_id",),
    primary_key=("sales_order_line_id",),
    description="One row per e-commerce order line, keyed by order number and product.",
    column_descriptions={
        "sales_order_line_id": "MD5 of order_number and product_id; NULL parts use a fixed token.",
        "customer_id": "Business key of the ordering customer (dim_customers.customer_business_key).",
        "order_datetime": "Order time in UTC, normalised from the landed text.",
        "line_revenue": "unit_price * quantity.",
    },
)

FCT_ORDERS = Contract(
    table="fct_orders",
    columns=(("order_id", "bigint"), ("ret_customer_id", "bigint"),
             ("order_amount", "decimal(18,2)"), ("order_status", "string"),
             ("cancel_return_reason", "string"), ("created_at", "timestamp"),
             ("is_cancelled", "boolean"), ("is_returned", "boolean"),
             ("has_cancel_return_reason", "boolean")),
    required=("order_id",),
    primary_key=("order_id",),
    description="B2B orders with cancellation, return and reason flags.",
)

#: The four contracted marts by name.
CONTRACTS = {c.table: c for c in (DIM_CUSTOMERS, DIM_LOYALTY_SEGMENTS, FCT_SALES, FCT_ORDERS)}

#: Business key that all guest checkouts share.
GUEST_CUSTOMER = "C0000000000"

#: Ticket statuses that mean a ticket is no longer open.
CLOSED_TICKET_STATUSES = ("closed", "resolved")

# ---------------------------------------------------------------- models


#: Customer columns the current-version models carry.
CURRENT_CUSTOMER_COLUMNS = ("customer_id", "customer_business_key", "customer_name",
                            "loyalty_segment", "region", "state", "city", "district",
                            "postcode", "units_purchased", "valid_from")


def current_customers(stg_customers: DataFrame,
                      columns: tuple[str, ...] = CURRENT_CUSTOMER_COLUMNS) -> DataFrame:
    """One version per business key: greatest ``valid_from`` (NULL last), ties to
    the greater ``customer_id``. ``valid_to`` is ignored, so once the newest
    version is soft-deleted the previous one is current again.

    Only ``columns`` are carried: the winning row travels as one struct through
    the aggregate, which the optimizer cannot prune, so wide text columns such
    as shipping addresses are dropped before it."""
    return latest_per_key(stg_customers.select(*columns), ["customer_business_key"],
                          ["valid_from"], tie_break=["customer_id"])


def int_customers_enriched(stg_customers: DataFrame, stg_segments: DataFrame) -> DataFrame:
    """Current customers left-joined to segments on the exact segment code."""
    cur = current_customers(stg_customers)
    seg = stg_segments.select("loyalty_segment_id", "loyalty_segment_description",
                              "unit_threshold")
    joined = lookup_left_join(cur, seg, "loyalty_segment", "loyalty_segment_id")
    return joined.select(
        "customer_id", "customer_business_key", "customer_name", "loyalty_segment",
        "loyalty_segment_description", "unit_threshold", "region", "state", "city",
        "district", "postcode", "units_purchased")


def int_order_items(stg_sales: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per payload element with ``line_revenue`` (see ``explode_items``);
    ``extra`` order columns are carried along."""
    items = explode_items(stg_sales, "ordered_products", ITEM_FIELDS,
                          keep=["sales_order_id", "order_number", "customer_id",
                                "order_datetime", *extra])
    return items.withColumn("line_revenue", line_revenue("unit_price", "quantity"))


def order_revenue(products: Column) -> Column:
    """The revenue of an order's lines, straight from its payload; 0 where nothing has a price and a quantity."""
    return F.coalesce(F.aggregate(products, F.lit(0.0), lambda total, item: total + F.coalesce(
        line_revenue(item["price"], item["qty"]), F.lit(0.0))), F.lit(0.0))


def int_order_items_from_json(stg_sales_json: DataFrame) -> DataFrame:
    """Same as :func:`int_order_items` when ``ordered_products`` arrives as JSON
    text: fields are parsed as text and cast afterwards; NULL, empty or
    unparseable text gives no rows."""
    items = explode_json_items(stg_sales_json, "ordered_products", ITEM_FIELDS,
                               keep=["sales_order_id", "order_number", "customer_id",
                                     "order_datetime"])
    return items.withColumn("line_revenue", line_revenue("unit_price", "quantity"))


def sales_lines(items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order lines in the shape of the sales fact, keyed by order number and product;
    ``extra`` columns of ``items`` are carried after the fact's columns."""
    return items.select(
        surrogate_key("order_number", "product_id").alias("sales_order_line_id"),
        F.col("sales_order_id").cast("bigint"), F.col("order_number").cast("string"),
        F.col("customer_id").cast("string"), F.col("product_id").cast("string"),
        F.col("product_name").cast("string"), F.col("order_datetime").cast("timestamp"),
        F.col("unit_price").cast("double"), F.col("quantity").cast("bigint"),
        F.col("line_revenue").cast("double"), *extra)


def dim_customers(enriched: DataFrame) -> DataFrame:
    return enriched.select(*DIM_CUSTOMERS.names)


def dim_loyalty_segments(stg_segments: DataFrame) -> DataFrame:
    return stg_segments.select(*DIM_LOYALTY_SEGMENTS.names)


def fct_orders(stg_orders: DataFrame) -> DataFrame:
    """B2B orders with flags: status compared lower-cased but untrimmed, a reason
    counts when not blank after trimming spaces."""
    return stg_orders.select(
        "order_id", "ret_customer_id", "order_amount", "order_status",
        "cancel_return_reason", "created_at",
        status_flag("order_status", "cancelled").alias("is_cancelled"),
        status_flag("order_status", "returned").alias("is_returned"),
        non_blank_flag("cancel_return_reason").alias("has_cancel_return_reason"))


def fct_support_tickets(stg_tickets: DataFrame) -> DataFrame:
    """Tickets with ``is_open``: false only for closed or resolved (any case, untrimmed)."""
    return stg_tickets.select(
        "ticket_id", "ret_customer_id", "issue_type", "ticket_status", "created_at",
        open_flag("ticket_status", CLOSED_TICKET_STATUSES).alias("is_open"))


class Core:
    """Core models over one set of staged tables."""

    def __init__(self, stg: Staged):
        self.stg = stg

    def enriched(self) -> DataFrame:
        return int_customers_enriched(self.stg.customers(), self.stg.loyalty_segments())

    def order_items(self) -> DataFrame:
        return int_order_items(self.stg.sales_orders())

    def dim_customers(self) -> DataFrame:
        return dim_customers(self.enriched())

    def dim_loyalty_segments(self) -> DataFrame:
        return dim_loyalty_segments(self.stg.loyalty_segments())

    def fct_sales(self) -> DataFrame:
        """The sales fact as a first full load computes it."""
        return sales_lines(self.order_items())

    def fct_orders(self) -> DataFrame:
        return fct_orders(self.stg.ret_orders())

    def fct_support_tickets(self) -> DataFrame:
        return fct_support_tickets(self.stg.ret_tickets())


def core(spark: SparkSession, location: str | None) -> Core:
    return Core(staged(spark, location))


def publish(df: DataFrame, path: str, contract: Contract | None = None) -> DataFrame:
    """Write a model in full (contract checked before the write) and read it back."""
    return table_sink(df, path, contract=contract)


# ---------------------------------------------------------------- jobs
# Each job reads the raw tables at ``location`` and publishes its table to a
# fresh folder under the session's shared folder, returning the stored rows.

def int_customers_enriched_job(spark: SparkSession, location: str) -> DataFrame:
    return core(spark, location).enriched()


def int_order_items_job(spark: SparkSession, location: str) -> DataFrame:
    return core(spark, location).order_items()


def dim_customers_job(spark: SparkSession, location: str) -> DataFrame:
    return publish(core(spark, location).dim_customers(),
                   job_folder(spark, "dim_customers"), DIM_CUSTOMERS)


def dim_loyalty_segments_job(spark: SparkSession, location: str) -> DataFrame:
    return publish(core(spark, location).dim_loyalty_segments(),
                   job_folder(spark, "dim_loyalty_segments"), DIM_LOYALTY_SEGMENTS)


def fct_sales_full_load_job(spark: SparkSession, location: str) -> DataFrame:
    """The first full load, stored month-partitioned so daily loads can follow."""
    from retail_marts.plans.incremental import full_load
    from retail_marts.sources.fact_store import PartitionedFactStore
    from retail_marts.sources.raw import RawTables
    store = PartitionedFactStore(spark, f"{job_folder(spark, 'fct_sales')}/fct_sales")
    return full_load(store, RawTables(spark, location)("sales_orders"))


def fct_orders_job(spark: SparkSession, location: str) -> DataFrame:
    return publish(core(spark, location).fct_orders(),
                   job_folder(spark, "fct_orders"), FCT_ORDERS)


def fct_support_tickets_job(spark: SparkSession, location: str) -> DataFrame:
    return publish(core(spark, location).fct_support_tickets(),
                   job_folder(spark, "fct_support_tickets"))


# ---------------------------------------------------------------- the same in SQL

CORE_SQL = STAGING_SQL + [
    ("current_customers", """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_business_key
                               ORDER BY valid_from DESC NULLS LAST, customer_id DESC) AS _rn
  FROM stg_customers) WHERE _rn = 1"""),
    ("int_customers_enriched", """
SELECT c.customer_id, c.customer_business_key, c.customer_name, c.loyalty_segment,
       s.loyalty_segment_description, s.unit_threshold, c.region, c.state, c.city,
       c.district, c.postcode, c.units_purchased
FROM current_customers c LEFT JOIN stg_loyalty_segments s
  ON c.loyalty_segment = s.loyalty_segment_id"""),
    ("int_order_items", """
SELECT sales_order_id, order_number, customer_id, order_datetime,
       item.id AS product_id, item.name AS product_name,
       CAST(item.price AS DOUBLE) AS unit_price, CAST(item.qty AS BIGINT) AS quantity,
       CAST(item.price AS DOUBLE) * CAST(item.qty AS DOUBLE) AS line_revenue
FROM (SELECT *, unnest(ordered_products) AS item FROM stg_sales_orders)"""),
    ("fct_sales", """
SELECT md5(coalesce(order_number, '_surrogate_key_null_') || '-' ||
           coalesce(product_id, '_surrogate_key_null_')) AS sales_order_line_id,
       sales_order_id, order_number, customer_id, product_id, product_name, order_datetime,
       unit_price, quantity, line_revenue
FROM int_order_items"""),
    ("dim_customers", """
SELECT customer_id, customer_business_key, customer_name, loyalty_segment,
       loyalty_segment_description, region, state, city, units_purchased, unit_threshold
FROM int_customers_enriched"""),
    ("dim_loyalty_segments", """
SELECT loyalty_segment_id, loyalty_segment_description, unit_threshold
FROM stg_loyalty_segments"""),
    ("fct_orders", """
SELECT order_id, ret_customer_id, order_amount, order_status, cancel_return_reason, created_at,
       coalesce(lower(order_status) = 'cancelled', false) AS is_cancelled,
       coalesce(lower(order_status) = 'returned', false) AS is_returned,
       coalesce(cancel_return_reason IS NOT NULL AND trim(cancel_return_reason, ' ') <> '',
                false) AS has_cancel_return_reason
FROM stg_ret_orders"""),
    ("fct_support_tickets", """
SELECT ticket_id, ret_customer_id, issue_type, ticket_status, created_at,
       CASE WHEN lower(ticket_status) IN ('closed', 'resolved') THEN false ELSE true END
         AS is_open
FROM stg_ret_tickets"""),
]

INT_CUSTOMERS_ENRICHED_SQL = with_ctes(CORE_SQL, "SELECT * FROM int_customers_enriched")
INT_ORDER_ITEMS_SQL = with_ctes(CORE_SQL, "SELECT * FROM int_order_items")
FCT_SALES_SQL = with_ctes(CORE_SQL, "SELECT * FROM fct_sales")
DIM_CUSTOMERS_SQL = with_ctes(CORE_SQL, "SELECT * FROM dim_customers")
DIM_LOYALTY_SEGMENTS_SQL = with_ctes(CORE_SQL, "SELECT * FROM dim_loyalty_segments")
FCT_ORDERS_SQL = with_ctes(CORE_SQL, "SELECT * FROM fct_orders")
FCT_SUPPORT_TICKETS_SQL = with_ctes(CORE_SQL, "SELECT * FROM fct_support_tickets")
