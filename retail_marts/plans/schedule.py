"""Scheduled production runs: stop on stale sources, otherwise bring every stored table up to
date without rebuilding what has no new data.

A run leaves under its warehouse, beside the nine tables of the platform build: ``source_freshness``
and ``quality_report`` with one partition for each run, and ``runs``, the log of what every run did
with every table. The log is written last. A run that broke off isn't in it, so the next one
rebuilds all that has new data since the last run that is.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.operators.quality import FailedTests, StaleSource, raise_on_failed, raise_on_stale, with_warnings
from retail_marts.plans import checks
from retail_marts.plans.build import BUILD_ORDER, PLATFORM_BUILD_SQL, BuildFailed, build_tables, stored_table
from retail_marts.plans.core import Core
from retail_marts.plans.staging import Staged
from retail_marts.session import job_folder
from retail_marts.sources.history_store import RUN, run_key
from retail_marts.sources.raw import SOURCE_TABLES, RawTables
from retail_marts.sources.sinks import read_if_exists, replace_partitions

_LOG = logging.getLogger(__name__)

#: Raw tables that the platform tables are built from; marts follow through what they depend on.
RAW_SOURCES = {
    "dim_customers": {"customers", "loyalty_segments"},
    "dim_loyalty_segments": {"loyalty_segments"},
    "fct_sales": {"sales_orders"},
    "fct_orders": {"ret_orders"},
    "fct_support_tickets": {"ret_tickets"},
}

#: The runs of :func:`scheduled_platform_runs_job`, in UTC.
SCHEDULE = (dt.datetime(2025, 12, 30, 12), dt.datetime(2025, 12, 31), dt.datetime(2025, 12, 31, 12))


def raw_sources(table: str) -> set[str]:
    """The raw tables whose rows can change ``table``."""
    return RAW_SOURCES.get(table, set()).union(*map(raw_sources, BUILD_ORDER[table]))


def _store_for_run(df: DataFrame, path: str, run_at: dt.datetime) -> DataFrame:
    """Store ``df`` as the rows of one run; a repeated run replaces them."""
    key = run_key(run_at)
    replace_partitions(df.withColumn(RUN, F.lit(key)), path, [RUN])
    return df.sparkSession.read.parquet(path).where(F.col(RUN) == key).drop(RUN)


def _up_to_date_by(log: DataFrame | None, run_at: dt.datetime) -> dict[str, int]:
    """For each table the last earlier run that built it or found it current, in microseconds."""
    if log is None:
        return {}
    done = log.where((F.col(RUN) < run_key(run_at)) & F.col("outcome").isin("built", "reused"))
    return dict(done.groupBy("table_name").agg(F.max(F.unix_micros("run_at"))).collect())


def scheduled_run(spark: SparkSession, location: str | None, warehouse: str, run_at: dt.datetime,
                  warnings: Collection[tuple[str, str, str]] = ()) -> None:
    """One run over the raw rows that had landed by ``run_at``.

    Raises, after everything is stored and logged: StaleSource if a source was past its error
    limit (no table is touched then), BuildFailed after a breach of a contract, FailedTests if a
    declared test failed that isn't among ``warnings``."""
    raw = RawTables(spark, location, landed_by=run_at)
    freshness = _store_for_run(checks.freshness(raw, run_at), f"{warehouse}/source_freshness", run_at)
    newest = dict(freshness.select("table_name", F.unix_micros("max_loaded_at")).collect())
    stopped = not freshness.where(F.col("status") == "error").isEmpty()
    current = _up_to_date_by(read_if_exists(spark, f"{warehouse}/runs"), run_at)

    def has_news(table: str) -> bool:
        return table not in current or any((newest[source] or 0) > current[table] for source in raw_sources(table))

    failed: dict[str, str] = {}
    if stopped:
        outcomes = dict.fromkeys(BUILD_ORDER, "stopped")
        tables = {name: stored_table(spark, warehouse, name) for name in BUILD_ORDER}
    else:
        outcomes = {name: "built" if has_news(name) else "reused" for name in BUILD_ORDER}
        c = Core(Staged(raw))
        tables, failed = build_tables(c, warehouse, [name for name, done in outcomes.items() if done == "built"])
        outcomes |= dict.fromkeys(failed, "failed")
        report = _store_for_run(with_warnings(checks.quality_report(c, tables), warnings),
                                f"{warehouse}/quality_report", run_at)
    rows = [(name, outcome, None if tables.get(name) is None else tables[name].count())
            for name, outcome in outcomes.items()]
    log = _store_for_run(
        spark.createDataFrame(rows, "table_name string, outcome string, row_count bigint").coalesce(1)
        .select(utc_instant(run_at).alias("run_at"), "*"), f"{warehouse}/runs", run_at)
    if stopped:
        raise_on_stale(freshness)
    elif failed:
        raise BuildFailed(failed, log, report)
    else:
        raise_on_failed(report)


def scheduled_runs(spark: SparkSession, location: str | None, warehouse: str, times: Iterable[dt.datetime],
                   warnings: Collection[tuple[str, str, str]] = ()) -> DataFrame:
    """The runs at ``times``, in order, and what each did with every table. The next run is due
    whether or not the one before it stopped or had failing tests; a breach of a contract ends the series."""
    for run_at in times:
        try:
            scheduled_run(spark, location, warehouse, run_at, warnings)
        except (StaleSource, FailedTests) as problem:
            _LOG.warning("run at %s failed: %s", run_at, problem)
    return spark.read.parquet(f"{warehouse}/runs").drop(RUN)


def scheduled_platform_runs_job(spark: SparkSession, location: str) -> DataFrame:
    return scheduled_runs(spark, location, job_folder(spark, "scheduled_platform_runs"), SCHEDULE)


# ---------------------------------------------------------------- the same in SQL

def _runs_sql() -> str:
    times = [f"TIMESTAMP '{run_at}'" for run_at in SCHEDULE]
    live = "WHERE _fivetran_deleted"
    counts = " UNION ALL ".join(
        f"SELECT {time} AS seen_by, * FROM ("
        + PLATFORM_BUILD_SQL.replace(live, f"WHERE _fivetran_synced <= {time} AND{live[5:]}") + ")" for time in times)
    landed = " UNION ALL ".join(f"SELECT '{name}' AS source, CAST(_fivetran_synced AS TIMESTAMP) AS loaded FROM {name}"
                                for name in SOURCE_TABLES)
    reads = ", ".join(f"('{table}', '{source}')" for table in BUILD_ORDER for source in sorted(raw_sources(table)))
    return f"""
WITH runs AS (SELECT unnest([{", ".join(times)}]) AS run_at),
landed AS ({landed}),
newest AS (
  SELECT run_at, s.source, max(loaded) AS loaded
  FROM runs CROSS JOIN (SELECT unnest({list(SOURCE_TABLES)}) AS source) s
  LEFT JOIN landed l ON l.source = s.source AND l.loaded <= run_at GROUP BY ALL),
rated AS (SELECT run_at, bool_or(loaded IS NULL OR run_at - loaded > INTERVAL 24 HOURS) AS stopped FROM newest GROUP BY 1),
judged AS (
  SELECT r.run_at, r.stopped, max(p.run_at) AS before
  FROM rated r LEFT JOIN rated p ON p.run_at < r.run_at AND NOT p.stopped GROUP BY ALL),
reads AS (SELECT * FROM (VALUES {reads}) AS t(table_name, source)),
outcomes AS (
  SELECT j.run_at, table_name, CASE WHEN any_value(stopped) THEN 'stopped'
           WHEN any_value(before) IS NULL OR max(loaded) > any_value(before) THEN 'built' ELSE 'reused' END AS outcome,
         CASE WHEN any_value(stopped) THEN any_value(before) ELSE j.run_at END AS seen_by
  FROM judged j JOIN newest n ON n.run_at = j.run_at JOIN reads USING (source) GROUP BY j.run_at, table_name),
counts AS ({counts})
SELECT run_at, o.table_name, outcome, row_count
FROM outcomes o LEFT JOIN counts c ON c.seen_by = o.seen_by AND c.table_name = o.table_name"""


#: Each run's freshness and new data from landing times, and the tables' sizes from a full build at that time.
SCHEDULED_PLATFORM_RUNS_SQL = _runs_sql()
