"""Incremental loading of the sales fact and upkeep of the daily revenue aggregate.

A scheduled run on day *d* sees the raw orders synced before *d* + 1 day. The
first run stores every line; each later run takes only lines whose
``order_datetime`` is strictly after the stored high-water mark *M* and merges
them on ``sales_order_line_id`` (stored rows with a matching key are removed,
all incoming lines inserted). Late rows, NULL times and times equal to *M* are
therefore skipped, as the scheduled load does.

:func:`merge_runs` applies a whole range of daily runs in one commit. Because
*M* before run *r* is the running maximum of the order times of all runs
before *r*, and a key ends up holding exactly the lines of the last run that
brought it, the result equals running the days one after another. A single
scheduled run is the one-day case.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.operators.contracts import enforce_contract
from retail_marts.operators.merge import EMPTY_TARGET_FLOOR
from retail_marts.operators.refresh import aggregate_refresh
from retail_marts.plans.core import CORE_SQL as _CORE_SQL
from retail_marts.plans.core import FCT_SALES, int_order_items, sales_lines
from retail_marts.plans.sqlref import with_ctes as _with_ctes
from retail_marts.plans.finance import daily_revenue, fct_daily_revenue, with_order_date
from retail_marts.plans.staging import stg_sales_orders
from retail_marts.session import job_folder
from retail_marts.sources.fact_store import PARTITION, PartitionedFactStore, month_key
from retail_marts.sources.raw import RawTables
from retail_marts.sources.sinks import read_if_exists

KEY = "sales_order_line_id"
RUN = "_run"


@dataclass
class MergeResult:
    """What one commit changed."""

    last_run: dt.date
    lines_merged: int
    touched_dates: DataFrame | None  # order dates of inserted or removed lines
    touched_months: list


def lines_by_run(raw_sales: DataFrame) -> DataFrame:
    """Fact lines of the raw orders plus ``_run``, the UTC date of the row's sync:
    the daily run in which the row is first seen."""
    stg = stg_sales_orders(raw_sales).withColumn(RUN, F.to_date("_fivetran_synced"))
    return sales_lines(int_order_items(stg, extra=(RUN,)), extra=(RUN,))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a work folder of the store and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_runs(store: PartitionedFactStore, raw_sales: DataFrame, last_run: dt.date,
               first_run: dt.date | None = None, track_dates: bool = False,
               before_log: Callable[[MergeResult], None] | None = None) -> MergeResult | None:
    """Apply every daily run after the store's last run up to ``last_run`` in one
    commit. Returns None when there is nothing to do (already applied).

    The lines of the runs, the winning lines and the new content of the
    touched months are each written once to the store's work folder, so
    nothing is recomputed and the rewrite of a month never depends on the
    files it replaces. With ``track_dates`` the result lists the order dates
    of every inserted or removed line, for refreshing date aggregates.

    ``before_log`` is called with the result before the run is logged as done.
    After a stop, the next call first finishes the rewrite that was under way,
    ``before_log`` included.
    """
    done = store.last_run()
    planned = store.planned_write()
    if planned is not None and (done is None or planned["run"] > done.toordinal()):
        result = _commit_planned(store, planned["run"], planned["months"], planned["content"],
                                 track_dates, before_log)
        done = result.last_run
        if done >= last_run:
            return result
    if done is not None and done >= last_run:
        return None
    work = f"{store.path}/_work"
    # Filter on the raw sync time itself so that Parquet skips row groups.
    synced = F.col("_fivetran_synced")
    window = synced < F.lit(last_run + dt.timedelta(days=1))
    if done is not None:
        window = window & (synced >= F.lit(done + dt.timedelta(days=1)))
    elif first_run is not None:
        window = window & (synced >= F.lit(first_run))
    lines = _materialize(lines_by_run(raw_sales.where(window)), f"{work}/lines")
    hwm0 = store.high_water_mark()
    floor = F.lit(EMPTY_TARGET_FLOOR).cast("timestamp")

    # One row per run: the mark before it is the running maximum of earlier runs.
    per_run = lines.groupBy(RUN).agg(F.max("order_datetime").alias("_mx"))
    before = F.max("_mx").over(Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1))
    if hwm0 is None:
        # The first scheduled run is the earliest sync date of any raw row, even
        # one that yields no lines; only that run loads without the time filter.
        first = raw_sales.where(window).select(F.min(F.to_date("_fivetran_synced"))).scalar()
        marks = per_run.select(RUN, F.col(RUN) == first, F.coalesce(before, floor))
    else:
        marks = per_run.select(RUN, F.lit(False), F.coalesce(F.greatest(before, hwm0), hwm0))
    marks = marks.toDF(RUN, "_first_load", "_mark")
    incoming = (lines.join(marks, RUN)
                .where(F.col("_first_load") | (F.col("order_datetime") > F.col("_mark")))
                .drop("_first_load", "_mark"))
    # A key keeps the lines of the last run that brought it.
    latest = incoming.groupBy(KEY).agg(F.max(RUN).alias("_win"))
    winners = (incoming.join(latest, KEY).where(F.col(RUN) == F.col("_win"))
               .drop("_win", RUN))
    winners = _materialize(enforce_contract(winners, FCT_SALES), f"{work}/winners")

    stored = store.read(with_partition=True)
    removed_dates = None
    if stored is None:
        content = "winners"
        touched = [r[0] for r in winners.select(month_key("order_datetime")).distinct().collect()]
    else:
        keys = winners.select(KEY).distinct()
        removed = stored.join(keys, KEY, "left_semi")
        moved = (removed.select(F.col(PARTITION).alias("m"))
                 .unionByName(winners.select(month_key("order_datetime").alias("m")))
                 .distinct())
        touched = [r[0] for r in moved.collect()]
        if track_dates:
            removed_dates = _materialize(removed.select(
                F.col("order_datetime").cast("date").alias("order_date")).distinct(),
                f"{work}/removed_dates")
        in_touched = F.col(PARTITION).isin([m for m in touched if m is not None])
        if None in touched:
            in_touched = in_touched | F.col(PARTITION).isNull()
        kept = stored.where(in_touched).join(keys, KEY, "left_anti").drop(PARTITION)
        content = "content"
        _materialize(kept.unionByName(winners), f"{work}/{content}")
    if track_dates:
        win_dates = winners.select(
            F.col("order_datetime").cast("date").alias("order_date")).distinct()
        _materialize(win_dates if removed_dates is None
                     else win_dates.unionByName(removed_dates).distinct(), f"{work}/touched_dates")
    store.plan_write(last_run.toordinal(), touched, content)
    return _commit_planned(store, last_run.toordinal(), touched, content, track_dates, before_log)


def _commit_planned(store: PartitionedFactStore, run: int, months: list, content: str,
                    track_dates: bool, before_log: Callable[[MergeResult], None] | None
                    ) -> MergeResult:
    """Replace the planned months from the work folder and log the run; may be repeated."""
    spark, work = store.spark, f"{store.path}/_work"
    merged = spark.read.parquet(f"{work}/winners").count()
    if merged:
        store.write_months(enforce_contract(spark.read.parquet(f"{work}/{content}"), FCT_SALES),
                           months)
    dates = spark.read.parquet(f"{work}/touched_dates") if track_dates else None
    result = MergeResult(dt.date.fromordinal(run), merged, dates, months)
    if before_log is not None:
        before_log(result)
    old_mark = store.high_water_mark()
    mark = spark.read.parquet(f"{work}/lines").select(F.max("order_datetime")).scalar()
    store.log_run(result.last_run, F.coalesce(
        mark if old_mark is None else F.greatest(mark, old_mark),
        F.lit(EMPTY_TARGET_FLOOR).cast("timestamp")), merged)
    return result


def promo_code(promo_info: str = "promo_info"):
    """Top-level ``code`` of the promotion JSON text; NULL when the text is NULL,
    malformed or has no code."""
    return F.get_json_object(F.col(promo_info), "$.code")


def merge_with_new_columns(target: DataFrame, batch: DataFrame, contract=FCT_SALES,
                           key: str = KEY) -> tuple[DataFrame, object]:
    """Upsert ``batch`` into ``target`` on ``key`` when the batch carries columns
    the target lacks.

    The contract is extended first (new columns appended with the batch's
    types), the batch is checked against it, then target rows whose key occurs
    in the batch are replaced and all batch rows inserted; every existing
    column is kept and old rows hold NULL in the new ones. Returns the merged
    rows (checked against the extended contract) and that contract.
    """
    from retail_marts.operators.merge import merge_upsert
    extended = contract
    for field in batch.schema.fields:
        if extended.type_of(field.name) is None:
            extended = extended.with_column(field.name, field.dataType.simpleString())
    batch = enforce_contract(batch, extended)
    merged = merge_upsert(target, batch, [key], new_columns="append")
    return enforce_contract(merged, extended), extended


def run_dates(raw_sales: DataFrame) -> list[dt.date]:
    """The schedule: every distinct UTC date of ``_fivetran_synced``, ascending
    (one value per day, collected on the driver)."""
    return [r[0] for r in raw_sales.select(F.to_date("_fivetran_synced").alias("d"))
            .where(F.col("d").isNotNull()).distinct().orderBy("d").collect()]


def full_load(store: PartitionedFactStore, raw_sales: DataFrame) -> DataFrame:
    """Rebuild the stored fact from every raw order: all lines, no time filter,
    written month by month (every month present is replaced, months no longer
    present are emptied). The orders are flattened once, for the write.

    The run log records the last sync date and the greatest order time, so
    daily incremental loads continue from this state.
    """
    store.replace_all(enforce_contract(lines_by_run(raw_sales).drop(RUN), FCT_SALES))
    stored = store.read()
    last = raw_sales.select(F.max(F.to_date("_fivetran_synced"))).first()[0]
    floor = F.lit(EMPTY_TARGET_FLOOR).cast("timestamp")
    store.log_run(last, F.coalesce(stored.select(F.max("order_datetime")).scalar(), floor),
                  stored.count())
    return stored


def fingerprints(df: DataFrame, part: Column) -> DataFrame:
    """Per value of ``part``: row count and the sum of 64-bit row hashes.

    Equal fingerprints mean equal multisets of rows up to a hash collision
    (about 2^-64 per part); computed with one map-side-combined aggregate.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in FCT_SALES.names]).cast("decimal(20,0)")
    return df.groupBy(part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h"))


def reconcile_with_rebuild(store: PartitionedFactStore, rebuilt: DataFrame) -> list:
    """Rewrite only the months of the stored fact whose rows differ from
    ``rebuilt`` (months missing on one side included); returns those months.

    The rewritten rows come from ``rebuilt`` alone, so no month is read while
    it is replaced. The run log gets an entry with the new high-water mark.
    """
    stored = store.read()
    month = month_key("order_datetime")
    new = fingerprints(rebuilt, month)
    if stored is None:
        months = [r[0] for r in new.select("part").collect()]
    else:
        old = fingerprints(stored, month)
        pairs = old.alias("o").join(new.alias("n"), F.col("o.part").eqNullSafe(F.col("n.part")),
                                    "full_outer")
        same = (F.col("o.n").eqNullSafe(F.col("n.n")) & F.col("o.h").eqNullSafe(F.col("n.h")))
        months = [r[0] for r in pairs.where(~same)
                  .select(F.coalesce(F.col("o.part"), F.col("n.part"))).collect()]
    if months:
        keep = F.coalesce(month_key("order_datetime").isin([m for m in months if m is not None]),
                          F.lit(False))
        if None in months:
            keep = keep | F.col("order_datetime").isNull()
        store.write_months(enforce_contract(rebuilt.where(keep), FCT_SALES), months)
        floor = F.lit(EMPTY_TARGET_FLOOR).cast("timestamp")
        last = store.last_run()
        now = store.read()
        store.log_run(last, F.coalesce(now.select(F.max("order_datetime")).scalar(), floor),
                      rebuilt.where(keep).count())
    return months


_PERIODS = {
    "day": lambda d: d,
    "month": lambda d: (d.year, d.month),
    "quarter": lambda d: (d.year, (d.month - 1) // 3),
    "year": lambda d: d.year,
}


def commit_groups(dates: list[dt.date], per: str = "month") -> list[dt.date]:
    """Last run date of each commit: ``all`` catches up in one commit; otherwise
    the first run alone, then one commit per ``day``, ``month``, ``quarter`` or
    ``year`` of run dates."""
    if not dates:
        return []
    if per == "all":
        return dates[-1:]
    period = _PERIODS[per]
    out = [dates[0]]
    rest = dates[1:]
    for prev, cur in zip(rest, rest[1:] + [None]):
        if cur is None or period(prev) != period(cur):
            out.append(prev)
    return out


DAILY_REVENUE_SCHEMA = ("order_date date, order_count bigint, total_units bigint, "
                        "total_revenue double, avg_order_value double")


class DailyRevenueStore:
    """The stored daily revenue aggregate, refreshed after each fact commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.path)

    def refresh(self, fact: PartitionedFactStore, result: MergeResult) -> None:
        """Recompute the touched dates from the whole current fact; keep the rest."""
        stored = self.read()
        current = fact.read(with_partition=True)
        if current is None:
            # Nothing stored yet (the runs so far brought no lines): empty aggregate.
            new = self.spark.createDataFrame([], DAILY_REVENUE_SCHEMA)
        elif stored is None:
            new = fct_daily_revenue(current.drop(PARTITION))
        else:
            months = [m for m in result.touched_months if m is not None]
            months_cond = F.col(PARTITION).isin(months)
            if None in result.touched_months:
                months_cond = months_cond | F.col(PARTITION).isNull()
            scoped = with_order_date(current.where(months_cond).drop(PARTITION))
            new = aggregate_refresh(stored, scoped, result.touched_dates, "order_date",
                                    daily_revenue)
        self.replace(new)

    def replace(self, new: DataFrame) -> None:
        """Store ``new``, which may be made from what is stored now, in place of it."""
        new.checkpoint(eager=True).coalesce(1).write.mode("overwrite").parquet(self.path)


def load_incrementally(spark: SparkSession, raw_sales: DataFrame, folder: str,
                       per: str = "all", refresh_daily: bool = False
                       ) -> tuple[PartitionedFactStore, DailyRevenueStore]:
    """Run the daily schedule over ``raw_sales`` into the fact stored at ``folder``,
    committing once per ``per``; optionally keep the daily aggregate current."""
    store = PartitionedFactStore(spark, f"{folder}/fct_sales")
    daily = DailyRevenueStore(spark, f"{folder}/fct_daily_revenue")
    for last in commit_groups(run_dates(raw_sales), per):
        merge_runs(store, raw_sales, last, track_dates=refresh_daily,
                   before_log=(lambda result: daily.refresh(store, result)) if refresh_daily else None)
    return store, daily


# ---------------------------------------------------------------- jobs

def fct_sales_incremental_job(spark: SparkSession, location: str) -> DataFrame:
    raw = RawTables(spark, location)("sales_orders")
    store, _ = load_incrementally(spark, raw, job_folder(spark, "fct_sales_incremental"))
    return store.read()


def fct_daily_revenue_refresh_job(spark: SparkSession, location: str) -> DataFrame:
    raw = RawTables(spark, location)("sales_orders")
    _, daily = load_incrementally(spark, raw, job_folder(spark, "fct_daily_revenue_refresh"),
                                  per="year", refresh_daily=True)
    return daily.read()


def fct_sales_reconcile_job(spark: SparkSession, location: str) -> DataFrame:
    """Load incrementally, then repair the stored fact against a full rebuild,
    rewriting only the months that differ."""
    from retail_marts.plans.core import core
    raw = RawTables(spark, location)("sales_orders")
    store, _ = load_incrementally(spark, raw, job_folder(spark, "fct_sales_reconcile"))
    reconcile_with_rebuild(store, core(spark, location).fct_sales())
    return store.read()


def fct_sales_rebuild_diff_job(spark: SparkSession, location: str) -> DataFrame:
    from retail_marts.operators.diff import multiset_diff
    from retail_marts.plans.core import core
    raw = RawTables(spark, location)("sales_orders")
    store, _ = load_incrementally(spark, raw, job_folder(spark, "fct_sales_rebuild_diff"))
    return multiset_diff(core(spark, location).fct_sales(), store.read(),
                         "only_rebuild", "only_incremental")


# ---------------------------------------------------------------- the same in SQL


_INCREMENTAL_CTES = _CORE_SQL + [
    ("run_lines", """
SELECT md5(coalesce(order_number, '_surrogate_key_null_') || '-' ||
           coalesce(item.id, '_surrogate_key_null_')) AS sales_order_line_id,
       sales_order_id, order_number, customer_id, item.id AS product_id,
       item.name AS product_name, order_datetime, CAST(item.price AS DOUBLE) AS unit_price,
       CAST(item.qty AS BIGINT) AS quantity,
       CAST(item.price AS DOUBLE) * CAST(item.qty AS DOUBLE) AS line_revenue,
       CAST(_fivetran_synced AS DATE) AS run_date
FROM (SELECT *, unnest(ordered_products) AS item FROM stg_sales_orders)"""),
    ("per_run", "SELECT run_date, max(order_datetime) AS mx FROM run_lines GROUP BY 1"),
    ("marks", """
SELECT run_date,
       run_date = (SELECT min(CAST(_fivetran_synced AS DATE)) FROM sales_orders) AS first_load,
       coalesce(max(mx) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING),
                TIMESTAMP '1900-01-01 00:00:00') AS mark
FROM per_run"""),
    ("incoming", """
SELECT l.* FROM run_lines l JOIN marks m USING (run_date)
WHERE m.first_load OR l.order_datetime > m.mark"""),
    ("incremental_fact", """
SELECT i.* EXCLUDE (run_date) FROM incoming i
JOIN (SELECT sales_order_line_id, max(run_date) AS win FROM incoming GROUP BY 1) w
  ON i.sales_order_line_id = w.sales_order_line_id AND i.run_date = w.win"""),
]

FCT_SALES_INCREMENTAL_SQL = _with_ctes(_INCREMENTAL_CTES, "SELECT * FROM incremental_fact")

DAILY_REVENUE_REFRESH_SQL = _with_ctes(_INCREMENTAL_CTES, """
SELECT CAST(order_datetime AS DATE) AS order_date, count(DISTINCT order_number) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units, sum(line_revenue) AS total_revenue,
       sum(line_revenue) / nullif(count(DISTINCT order_number), 0) AS avg_order_value
FROM incremental_fact GROUP BY 1""")

REBUILD_DIFF_SQL = _with_ctes(_INCREMENTAL_CTES + [
    ("tagged", """
SELECT *, 1 AS l, 0 AS r FROM fct_sales
UNION ALL SELECT *, 0, 1 FROM incremental_fact"""),
    ("counted", "SELECT * EXCLUDE (l, r), sum(l) AS nl, sum(r) AS nr FROM tagged GROUP BY ALL"),
], """
SELECT CASE WHEN nl > nr THEN 'only_rebuild' ELSE 'only_incremental' END AS side,
       * EXCLUDE (nl, nr), CAST(abs(nl - nr) AS BIGINT) AS copies
FROM counted WHERE nl <> nr""")
