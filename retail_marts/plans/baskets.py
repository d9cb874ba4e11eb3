"""Market basket analysis: which products are bought in the same order, and how much more
often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.plans.core import CORE_SQL, core
from retail_marts.plans.sqlref import with_ctes

#: Products of one order that are paired in one place. Larger orders are cut into blocks.
BLOCK_PRODUCTS = 200


def products_bought_together(items: DataFrame) -> DataFrame:
    """One row per pair of different products that an order holds, with the orders that hold
    both, each, and the lift.

    An order with more than :data:`BLOCK_PRODUCTS` products is cut into blocks, and each two
    of its blocks are paired in a row of their own, so a huge order spreads over many tasks.
    Pairs are counted before they are shuffled.
    """
    held = (items.where("sales_order_id is not null and product_id is not null")
            .select("sales_order_id", "product_id").distinct())
    sizes = held.groupBy("sales_order_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    dealt = (held.join(sizes, "sales_order_id")
             .withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    def of_block(name: str):
        return F.sort_array(F.collect_list(
            F.when(F.col("block") == F.col(name), F.col("product_id"))))

    paired = (dealt.select("sales_order_id", "product_id", "block", low, high)
              .groupBy("sales_order_id", "low", "high").agg(of_block("low").alias("ones"), of_block("high").alias("others")))
    pairs = (paired.select("low", "high", "others", F.posexplode("ones").alias("place", "one"))
             .select("one", F.explode(F.when(F.col("low") == F.col("high"), F.expr(
                 "slice(others, place + 2, size(others))")).otherwise(F.col("others"))).alias("another"))
             .groupBy(F.least("one", "another").alias("product_a"), F.greatest("one", "another").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders_together")))

    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = sizes.select(F.count(F.lit(1))).scalar()
    a = orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * all_orders / chance).alias("lift")))


def products_bought_together_job(spark: SparkSession, location: str) -> DataFrame:
    return products_bought_together(core(spark, location).order_items())


PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(CORE_SQL + [
    ("held", "SELECT DISTINCT sales_order_id, product_id FROM int_order_items WHERE product_id IS NOT NULL"),
    ("orders", "SELECT product_id, count(*) AS n FROM held GROUP BY 1"),
    ("pairs", """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM held a JOIN held b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id GROUP BY 1, 2"""),
], """
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM held)
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b""")
