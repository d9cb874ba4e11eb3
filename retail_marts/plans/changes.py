"""Change feed of sales orders: what each day's landings made of every order, with its revenue
before and after, so that downstream totals can follow late edits and deletions.

A day only touches the orders that landed on it. Each is reduced to a short state (rows, two sums
of row hashes, revenue), and the feed keeps the state that every change led to. The newest change
of an order is therefore its current state, and one write commits both.

Layout under the feed's folder::

    changes/since=<n>/   the changes of one load, named by the last day that was done before it
    _runs/               one row per completed load

A load that stopped half way isn't in the log. The next one starts from the same day and
overwrites the same partition, so nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.plans.core import order_revenue
from retail_marts.plans.incremental import run_dates
from retail_marts.plans.sqlref import with_ctes
from retail_marts.plans.staging import typed_payload
from retail_marts.session import job_folder
from retail_marts.sources.raw import RawTables
from retail_marts.sources.sinks import read_if_exists, replace_partitions

LANDED, DELETED = "_fivetran_synced", "_fivetran_deleted"
COLUMNS = ("run_date", "sales_order_id", "change", "revenue_before", "revenue_after")


def daily_states(raw: DataFrame) -> DataFrame:
    """The state of each order after every UTC day on which it landed.

    The rows of its latest landing count, equal rows once, deleted ones not. Two states are equal
    when their row counts and both hash sums are, whatever the order of the rows."""
    content = F.to_json(F.struct(*[c for c in raw.columns if c not in (LANDED, DELETED)]))
    rows = raw.select(
        F.col("id").alias("sales_order_id"), F.col(LANDED).alias("landed"), F.col(DELETED).alias("deleted"),
        F.xxhash64(content).cast("decimal(20,0)").alias("first_hash"),
        F.xxhash64(F.lit("second"), content).cast("decimal(20,0)").alias("second_hash"),
        order_revenue(typed_payload(raw)).alias("revenue")).distinct()
    live = ~F.coalesce(F.col("deleted"), F.lit(False))
    landings = rows.groupBy("sales_order_id", "landed").agg(
        F.count_if(live).alias("rows"),
        *(F.sum(F.when(live, F.col(c))).alias(c) for c in ("first_hash", "second_hash")),
        F.coalesce(F.sum(F.when(live, F.col("revenue"))), F.lit(0.0)).alias("revenue"))
    return landings.groupBy("sales_order_id", F.to_date("landed").alias("run_date")).agg(
        F.max(F.struct("landed", "rows", "first_hash", "second_hash", "revenue")).alias("state"))


def order_changes(states: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The days on which an order's state changed. ``current`` holds the states before all of them."""
    if current is not None:
        touched = current.join(states.select("sales_order_id").distinct(), "sales_order_id", "left_semi")
        states = states.unionByName(touched.withColumn("run_date", F.lit(None).cast("date")))
    by_day = Window.partitionBy("sales_order_id").orderBy(F.col("run_date").asc_nulls_first())  # one row per day
    had = F.coalesce(F.col("before.rows"), F.lit(0)) > 0
    has = F.col("state.rows") > 0
    differs = F.lit(False)
    for part in ("rows", "first_hash", "second_hash"):
        differs |= ~F.col(f"before.{part}").eqNullSafe(F.col(f"state.{part}"))
    change = F.when(~had & has, "new").when(had & ~has, "deleted").when(had & has & differs, "edited")
    return (states.withColumn("before", F.lag("state").over(by_day))
            .withColumn("change", change)
            .where("run_date is not null and change is not null")
            .select("run_date", "sales_order_id", "change",
                    F.coalesce("before.revenue", F.lit(0.0)).alias("revenue_before"),
                    F.col("state.revenue").alias("revenue_after"), "state"))


class OrderChangeFeed:
    """The stored feed of one orders table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last_run(self) -> dt.date | None:
        """The last day whose landings are in the feed."""
        runs = read_if_exists(self.spark, f"{self.path}/_runs")
        return None if runs is None else runs.agg(F.max("run_date")).first()[0]

    def _completed(self) -> DataFrame | None:
        last = self.last_run()
        changes = None if last is None else read_if_exists(self.spark, f"{self.path}/changes")
        return None if changes is None else changes.where(F.col("since") < last.toordinal())

    def read(self) -> DataFrame | None:
        """All changes of completed loads."""
        changes = self._completed()
        return None if changes is None else changes.select(*COLUMNS)

    def load(self, raw: DataFrame, until: dt.date) -> bool:
        """Append the changes of every day after the last one done, up to ``until``. Loading many
        days at once gives the same feed as loading them one by one; False if all were done."""
        last = self.last_run()
        if last is not None and until <= last:
            return False
        landed = raw.where(F.col(LANDED) < utc_instant(until + dt.timedelta(days=1)))
        if last is not None:
            landed = landed.where(F.col(LANDED) >= utc_instant(last + dt.timedelta(days=1)))
        done = self._completed()
        current = None if done is None else done.groupBy("sales_order_id").agg(
            F.max_by("state", "run_date").alias("state"))
        since = 0 if last is None else last.toordinal()
        replace_partitions(order_changes(daily_states(landed), current).withColumn("since", F.lit(since)),
                           f"{self.path}/changes", ["since"])
        (self.spark.range(1).select(F.lit(until).alias("run_date")).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/_runs"))
        return True


def sales_order_change_feed_job(spark: SparkSession, location: str) -> DataFrame:
    """The feed after every day on which orders landed."""
    raw = RawTables(spark, location)("sales_orders")
    feed = OrderChangeFeed(spark, job_folder(spark, "sales_order_change_feed"))
    days = run_dates(raw)
    if not days:
        return order_changes(daily_states(raw)).select(*COLUMNS)
    feed.load(raw, days[-1])
    return feed.read()


SALES_ORDER_CHANGE_FEED_SQL = with_ctes([
    ("landed", """
SELECT DISTINCT id, CAST(_fivetran_synced AS TIMESTAMP) AS synced, _fivetran_deleted AS deleted, order_number,
       order_datetime, customer_id, customer_name, number_of_line_items, ordered_products, clicked_items, promo_info
FROM sales_orders"""),
    ("latest", "SELECT id, CAST(synced AS DATE) AS run_date, max(synced) AS synced FROM landed GROUP BY 1, 2"),
    ("contents", """
SELECT l.id, l.run_date, r.deleted IS DISTINCT FROM true AS live,
       CAST(to_json(struct_pack(a := order_number, b := order_datetime, c := customer_id, d := customer_name,
         e := number_of_line_items, f := ordered_products, g := clicked_items, h := promo_info)) AS VARCHAR) AS content,
       list_sum([CAST(x.price AS DOUBLE) * CAST(x.qty AS DOUBLE) FOR x IN ordered_products]) AS revenue
FROM latest l JOIN landed r ON r.id = l.id AND r.synced = l.synced"""),
    ("states", """
SELECT id, run_date, coalesce(list_sort(list(content) FILTER (WHERE live)), []) AS content,
       coalesce(sum(revenue) FILTER (WHERE live), 0) AS revenue
FROM contents GROUP BY 1, 2"""),
    ("steps", """
SELECT run_date, id, content, revenue, coalesce(lag(content) OVER days, []) AS content_before,
       coalesce(lag(revenue) OVER days, 0) AS revenue_before
FROM states WINDOW days AS (PARTITION BY id ORDER BY run_date)"""),
], """
SELECT run_date, id AS sales_order_id,
       CASE WHEN len(content_before) = 0 THEN 'new' WHEN len(content) = 0 THEN 'deleted' ELSE 'edited' END AS change,
       revenue_before, revenue AS revenue_after
FROM steps WHERE content <> content_before""")
