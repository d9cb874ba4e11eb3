"""Live gross margin per B2B order: the order stream is matched with the costs of goods, which
land up to five days before or after their order.

Both streams carry a watermark on their landing time, and a match has a time limit, so Spark drops
an order or a cost from its state as soon as nothing can match it any more. The slower stream sets
the pace; it doesn't matter which one runs ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators.cleaning import live_rows
from retail_marts.sources.raw import RAW_SCHEMAS
from retail_marts.sources.sinks import read_if_exists
from retail_marts.streaming.sources import catch_up, landing_stream

#: How far apart an order and its cost may land.
MATCH_WITHIN = "120 hours"
#: Rows of one landing share their time and may come in two batches; the watermark waits for them.
SAME_LANDING = "1 minute"

LANDED = "_fivetran_synced"


def stream_order_costs(spark: SparkSession, orders: str, costs: str, folder: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Match what has landed in both folders since the last call; gives the path of the results.

    An order is written once: with its cost when both have landed, or without one when the time
    for it has passed. Rows must land in order of their landing time."""
    order = (landing_stream(spark, orders, "ret_orders", max_files_per_trigger).where(live_rows())
             .select(F.col("id").alias("order_id"), F.col("amount").alias("order_amount"), F.col(LANDED).alias("ordered"))
             .withWatermark("ordered", SAME_LANDING))
    cost = (landing_stream(spark, costs, "ret_order_costs", max_files_per_trigger).where(live_rows())
            .select(F.col("order_id").alias("cost_of"), "cost_of_goods", F.col(LANDED).alias("costed"))
            .withWatermark("costed", SAME_LANDING))
    matched = order.join(cost, F.expr(
        f"order_id = cost_of and costed >= ordered - interval {MATCH_WITHIN} "
        f"and costed <= ordered + interval {MATCH_WITHIN}"), "left_outer")
    catch_up(spark, matched.select("order_id", "order_amount", F.col("cost_of").isNotNull().alias("cost_landed"), "cost_of_goods")
             .writeStream.format("parquet").option("path", f"{folder}/matched")
             .option("checkpointLocation", f"{folder}/_checkpoint").outputMode("append"))
    return f"{folder}/matched"


def order_margins(spark: SparkSession, orders: str, matched: str) -> DataFrame:
    """One row per live order that has landed; those still waiting for a cost have none yet."""
    landed = (spark.read.schema(RAW_SCHEMAS["ret_orders"]).parquet(orders).where(live_rows())
              .select(F.col("id").alias("order_id"), F.col("amount").alias("order_amount"),
                      F.lit(False).alias("cost_landed"), F.lit(None).cast("decimal(18,2)").alias("cost_of_goods")))
    done = read_if_exists(spark, matched)
    rows = landed if done is None else done.unionByName(landed.join(done.select("order_id"), "order_id", "left_anti"))
    amount, margin = F.col("order_amount"), F.col("gross_margin")
    return (rows.withColumn("gross_margin", amount - F.col("cost_of_goods"))
            .withColumn("gross_margin_pct", F.try_divide((100 * margin).cast("double"), amount.cast("double")))
            # Below 0 or above 100 percent, told from the exact amounts.
            .withColumn("margin_warning", F.coalesce((margin * amount < 0) | (margin * amount > amount * amount) &
                                                     (amount != 0), F.lit(False))))


ORDER_MARGIN_SQL = """
SELECT o.id AS order_id, amount AS order_amount, c.order_id IS NOT NULL AS cost_landed, cost_of_goods,
       amount - cost_of_goods AS gross_margin,
       CASE WHEN amount <> 0 THEN 100.0 * CAST(amount - cost_of_goods AS DOUBLE) / CAST(amount AS DOUBLE) END
         AS gross_margin_pct,
       coalesce(amount <> 0 AND ((amount - cost_of_goods < 0) <> (amount < 0) AND amount <> cost_of_goods
                                 OR abs(amount - cost_of_goods) > abs(amount)), false) AS margin_warning
FROM ret_orders o LEFT JOIN ret_order_costs c
  ON c.order_id = o.id AND c._fivetran_deleted IS DISTINCT FROM true
 AND c._fivetran_synced BETWEEN o._fivetran_synced - INTERVAL 120 HOURS AND o._fivetran_synced + INTERVAL 120 HOURS
WHERE o._fivetran_deleted IS DISTINCT FROM true"""
