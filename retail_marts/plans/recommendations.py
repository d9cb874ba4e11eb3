"""Products to recommend to each customer: those most often in one order with what they own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.plans.baskets import products_bought_together
from retail_marts.plans.core import CORE_SQL, core
from retail_marts.plans.sqlref import with_ctes

#: Neighbours kept for each product, and recommendations for each customer.
NEIGHBOURS, RECOMMENDED = 20, 10
#: Orders added to the divisor of a similarity, so that a few chance orders don't make two products similar.
DAMPING = 100
#: Order lines whose customers are scored in one task. Each can bring :data:`NEIGHBOURS` candidates.
TASK_LINES = 100_000


def similar_products(pairs: DataFrame) -> DataFrame:
    """Per product its :data:`NEIGHBOURS` most similar others, as an array of (product, similarity).

    ``pairs`` is the result of :func:`products_bought_together`. Similarity is the share of the
    orders with either product that hold both, damped, in millionths."""
    either = F.col("orders_a") + F.col("orders_b") - F.col("orders_together") + DAMPING
    rated = pairs.select("product_a", "product_b", F.floor(
        (F.col("orders_together") * 1000000).cast("decimal(38,0)") / either).cast("bigint").alias("similarity"))
    both_ways = rated.select(F.col("product_a").alias("owned"), F.col("product_b").alias("product"), "similarity") \
        .unionByName(rated.select(F.col("product_b").alias("owned"), F.col("product_a").alias("product"), "similarity"))
    best = Window.partitionBy("owned").orderBy(F.desc("similarity"), "product")
    return (both_ways.where("similarity > 0").withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= NEIGHBOURS)
            .groupBy("owned").agg(F.collect_list(F.struct("product", "similarity")).alias("neighbours")))


def product_recommendations(items: DataFrame) -> DataFrame:
    """The :data:`RECOMMENDED` best products that each customer doesn't own yet, fewer if fewer score.

    A product scores the sum of its similarities to the owned products that have it as a neighbour.
    What a customer owns goes through the same sum as the candidates, marked, so that no second join
    has to take it out again. Equal scores go by product id.

    Customers are dealt out once, to more tasks the more lines there are, and stay there while their
    candidates are listed and summed up. The neighbours, a few for each product, go to every task."""
    bought = (items.where("customer_id is not null and product_id is not null")
              .select("customer_id", F.col("product_id").alias("owned")))
    owned = bought.distinct().repartition(1 + bought.count() // TASK_LINES, "customer_id")
    neighbours = F.broadcast(similar_products(products_bought_together(items)))
    listed = F.transform("neighbours", lambda n: F.struct(n["product"], n["similarity"], F.lit(False).alias("has")))
    itself = F.struct(F.col("owned").alias("product"), F.lit(0).cast("bigint").alias("similarity"), F.lit(True).alias("has"))
    scores = (owned.join(neighbours, "owned").select("customer_id", F.inline(F.concat(listed, F.array(itself))))
              .groupBy("customer_id", "product").agg(F.sum("similarity").alias("score"), F.max("has").alias("has"))
              .where("not has"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RECOMMENDED)
            .select("customer_id", "rank", F.col("product").alias("product_id"), "score"))


def product_recommendations_job(spark: SparkSession, location: str) -> DataFrame:
    return product_recommendations(core(spark, location).order_items())


PRODUCT_RECOMMENDATIONS_SQL = with_ctes(CORE_SQL + [
    ("held", "SELECT DISTINCT sales_order_id, product_id FROM int_order_items WHERE product_id IS NOT NULL"),
    ("orders", "SELECT product_id, count(*) AS n FROM held GROUP BY 1"),
    ("pairs", """
SELECT a.product_id AS owned, b.product_id AS product, count(*) AS n
FROM held a JOIN held b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id GROUP BY 1, 2"""),
    ("neighbours", """
SELECT owned, product, (1000000 * p.n) // (a.n + b.n - p.n + 100) AS similarity
FROM pairs p JOIN orders a ON a.product_id = owned JOIN orders b ON b.product_id = product WHERE similarity > 0
QUALIFY row_number() OVER (PARTITION BY owned ORDER BY similarity DESC, product) <= 20"""),
    ("owners", """
SELECT DISTINCT customer_id, product_id AS owned FROM int_order_items
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"""),
    ("scores", """
SELECT o.customer_id, n.product, CAST(sum(similarity) AS BIGINT) AS score FROM owners o JOIN neighbours n USING (owned)
WHERE NOT EXISTS (SELECT 1 FROM owners h WHERE h.customer_id = o.customer_id AND h.owned = n.product) GROUP BY 1, 2"""),
], """
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS INT) AS rank,
       product AS product_id, score
FROM scores QUALIFY rank <= 10""")
