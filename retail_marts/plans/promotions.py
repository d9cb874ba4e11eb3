"""What each promotion code brought: orders, revenue, customers won, and what those customers
spent afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.plans.core import GUEST_CUSTOMER, order_revenue
from retail_marts.plans.incremental import promo_code
from retail_marts.plans.sqlref import with_ctes
from retail_marts.plans.staging import NORMALIZE_TIMESTAMP_SQL, stg_sales_orders
from retail_marts.sources.raw import RawTables


def current_orders(raw: DataFrame) -> DataFrame:
    """The rows of each order's latest landing, equal rows once; deleted ones are still marked."""
    last = raw.groupBy(F.col("id").alias("_order")).agg(F.max("_fivetran_synced").alias("_last"))
    return (raw.join(last, (F.col("id") == F.col("_order")) & (F.col("_fivetran_synced") == F.col("_last")))
            .select(*raw.columns).distinct())


def promotion_performance(stg_sales: DataFrame) -> DataFrame:
    """One row per promotion code, also for orders without one.

    A customer is won by the code of their first order, by each code if several orders share that
    time. Purchases are summed per customer, time and code before they meet the customer's first
    time; the shared guest account is no customer and leaves before that."""
    orders = stg_sales.select("sales_order_id", "customer_id", "order_datetime", promo_code().alias("promo_code"),
                              order_revenue(F.col("ordered_products")).alias("revenue"))
    sold = orders.groupBy("promo_code").agg(F.count_distinct("sales_order_id").alias("orders"),
                                            F.sum("revenue").alias("revenue"))

    purchases = (orders.where(F.col("customer_id") != GUEST_CUSTOMER)
                 .groupBy("customer_id", "order_datetime", "promo_code").agg(F.sum("revenue").alias("revenue")))
    first = purchases.groupBy("customer_id").agg(F.min("order_datetime").alias("first_time"))
    per_customer = purchases.join(first, "customer_id").groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("order_datetime") > F.col("first_time"), F.col("revenue"))),
                   F.lit(0.0)).alias("later"),
        # The codes of one moment, mostly a single one; the struct keeps a missing code.
        F.collect_set(F.when(F.col("order_datetime") == F.col("first_time"), F.struct("promo_code"))).alias("codes"))
    won = (per_customer.select("later", F.explode("codes").alias("code")).groupBy(F.col("code.promo_code").alias("_code"))
           .agg(F.count(F.lit(1)).alias("customers_won"), F.sum("later").alias("later_revenue")))
    return sold.join(won, F.col("promo_code").eqNullSafe(F.col("_code")), "left").select(
        "promo_code", "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
        F.coalesce("customers_won", F.lit(0)).cast("bigint").alias("customers_won"),
        F.coalesce("later_revenue", F.lit(0.0)).alias("later_revenue"))


def promotion_performance_job(spark: SparkSession, location: str) -> DataFrame:
    return promotion_performance(stg_sales_orders(current_orders(RawTables(spark, location)("sales_orders"))))


PROMOTION_PERFORMANCE_SQL = with_ctes([
    ("landed", """
SELECT DISTINCT id, CAST(_fivetran_synced AS TIMESTAMP) AS synced, _fivetran_deleted, order_number, order_datetime,
       customer_id, customer_name, number_of_line_items, ordered_products, clicked_items, promo_info
FROM sales_orders QUALIFY synced = max(synced) OVER (PARTITION BY id)"""),
    ("known", f"""
SELECT id, customer_id, {NORMALIZE_TIMESTAMP_SQL.replace("{s}", "order_datetime")} AS placed,
       CASE WHEN json_valid(promo_info) THEN json_extract_string(promo_info, '$.code') END AS code,
       coalesce(list_sum([CAST(x.price AS DOUBLE) * CAST(x.qty AS DOUBLE) FOR x IN ordered_products]), 0) AS revenue
FROM landed WHERE _fivetran_deleted IS DISTINCT FROM true"""),
    ("dated", """
SELECT *, min(placed) OVER (PARTITION BY customer_id) AS first FROM known
WHERE customer_id IS NOT NULL AND customer_id <> 'C0000000000'"""),
    ("won", "SELECT DISTINCT code, customer_id FROM dated WHERE placed = first"),
    ("later", "SELECT customer_id, sum(revenue) FILTER (WHERE placed > first) AS revenue FROM dated GROUP BY 1"),
    ("gains", """
SELECT code, count(*) AS customers, sum(revenue) AS revenue FROM won JOIN later USING (customer_id) GROUP BY 1"""),
    ("sold", "SELECT code, count(DISTINCT id) AS orders, sum(revenue) AS revenue FROM known GROUP BY 1"),
], """
SELECT s.code AS promo_code, s.orders, s.revenue, s.revenue / s.orders AS avg_order_value,
       coalesce(g.customers, 0) AS customers_won, coalesce(g.revenue, 0) AS later_revenue
FROM sold s LEFT JOIN gains g ON g.code IS NOT DISTINCT FROM s.code""")
