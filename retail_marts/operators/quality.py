"""Data-quality checks.

A check yields its offending rows (or values) as a lazy DataFrame and passes
when there are none. Reports count failures with aggregates, so only counts
ever reach the driver. Row-level checks on one table are folded into a single
aggregate with one ``count_if`` per check, so each table is scanned once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.functions.timestamps import utc_instant

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


# ---------------------------------------------------------------- single checks

def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Non-NULL values (or value tuples) that occur more than once, with ``occurrences``."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (empty text is not NULL)."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field`` (exact equality)."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def accepted_values_fail(col: str, values: Iterable) -> Column:
    """Condition of a failing row: non-NULL and not one of ``values`` (case-sensitive)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Values outside ``values`` with their ``occurrences``; NULL passes."""
    return (df.where(accepted_values_fail(col, values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")))


def accepted_range_fail(col: str, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """Condition of a row outside the bounds; NULL passes."""
    c = F.col(col)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        cond = cond | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return F.coalesce(cond, F.lit(False))


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside ``[min_value, max_value]``; NULL passes."""
    return df.where(accepted_range_fail(col, min_value, max_value, inclusive))


def check_predicate(df: DataFrame, fails: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows matching a failure condition (a NULL comparison is not a failure)."""
    out = df.where(F.coalesce(fails, F.lit(False)))
    return out.select(*cols) if cols else out


# ---------------------------------------------------------------- reports

@dataclass(frozen=True)
class RowCheck:
    """A per-row test: ``fails`` is true on each offending row."""

    table: str
    column: str
    test: str
    fails: Column


@dataclass(frozen=True)
class SetCheck:
    """A test whose failures need a shuffle (uniqueness, relationships): the
    failures frame holds one row per failure, or one row per group of failures
    with their number in ``weight``."""

    table: str
    column: str
    test: str
    failures: DataFrame
    weight: str | None = None


def unique_check(table: str, df: DataFrame, col: str) -> SetCheck:
    """Uniqueness as a report entry: one failure per repeated non-NULL value."""
    return SetCheck(table, col, "unique", check_unique(df, col))


def orphan_counts(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Orphan child keys with their row counts (``_rows``).

    Child rows are counted per key before the anti join (combined map-side), so
    a key held by a large share of the rows reaches the join as one row.
    """
    per_key = (child.where(F.col(col).isNotNull()).groupBy(col)
               .agg(F.count(F.lit(1)).alias("_rows")))
    return check_relationships(per_key, col, parent, field)


def relationships_check(table: str, child: DataFrame, col: str,
                        parent: DataFrame, field: str) -> SetCheck:
    """Relationship as a report entry: one failure per orphan child row."""
    return SetCheck(table, col, "relationships", orphan_counts(child, col, parent, field),
                    weight="_rows")


def not_null_check(table: str, col: str) -> RowCheck:
    return RowCheck(table, col, "not_null", F.col(col).isNull())


def accepted_values_check(table: str, col: str, values: Iterable) -> RowCheck:
    return RowCheck(table, col, "accepted_values", accepted_values_fail(col, values))


def accepted_range_check(table: str, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> RowCheck:
    return RowCheck(table, col, "accepted_range",
                    accepted_range_fail(col, min_value, max_value, inclusive))


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def run_checks(tables: Mapping[str, DataFrame], row_checks: Sequence[RowCheck] = (),
               set_checks: Sequence[SetCheck] = ()) -> DataFrame:
    """One report row per check: table, column, test, failures, status.

    Row checks of a table share one aggregate (one scan of that table); each
    set check is one count over its failures frame. The parts are unioned into
    a single lazy DataFrame.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowCheck]] = {}
    for chk in row_checks:
        by_table.setdefault(chk.table, []).append(chk)
    for table, checks in by_table.items():
        agg = tables[table].agg(*[
            F.count_if(F.coalesce(c.fails, F.lit(False))).alias(f"_c{i}")
            for i, c in enumerate(checks)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c.column).alias("column_name"), F.lit(c.test).alias("test_name"),
                     F.col(f"_c{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(checks)])).alias("s"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name",
                                    "s.test_name", "s.failures"))
    for chk in set_checks:
        n = F.count(F.lit(1)) if chk.weight is None else F.coalesce(F.sum(chk.weight), F.lit(0))
        parts.append(chk.failures.agg(n.cast("bigint").alias("failures"))
                     .select(F.lit(chk.table).alias("table_name"),
                             F.lit(chk.column).alias("column_name"),
                             F.lit(chk.test).alias("test_name"), "failures"))
    if not parts:
        raise ValueError("no checks given")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", _status(F.col("failures")))


class FailedTests(Exception):
    """Raised when a test failed that isn't declared as a warning."""


def with_warnings(report: DataFrame, warnings: Collection[tuple[str, str, str]]) -> DataFrame:
    """The report with status ``warn`` instead of ``fail`` for the tests declared as warnings,
    each given as (table, column, test)."""
    declared = F.struct("table_name", "column_name", "test_name").isin(
        [F.struct(*map(F.lit, test)) for test in warnings]) if warnings else F.lit(False)
    return report.withColumn("status", F.when((F.col("status") == "fail") & declared, F.lit("warn"))
                             .otherwise(F.col("status")))


def raise_on_failed(report: DataFrame) -> None:
    """Fail the run when any test failed; warnings don't count (collects one row per failed test)."""
    failed = [f"{r.test_name} of {r.table_name}.{r.column_name}: {r.failures}"
              for r in report.where(F.col("status") == "fail").collect()]
    if failed:
        raise FailedTests("; ".join(sorted(failed)))


# ---------------------------------------------------------------- freshness

class StaleSource(Exception):
    """Raised when a source's newest load is older than its error limit."""


def source_freshness(sources: Mapping[str, DataFrame], loaded_at: str,
                     warn_after: dt.timedelta, error_after: dt.timedelta,
                     as_of) -> DataFrame:
    """Age of each source's newest load against warn and error limits.

    One row per source: ``max_loaded_at``, ``age_hours`` (double) and ``status``:
    ``pass`` up to ``warn_after``, ``warn`` up to ``error_after``, else ``error``.
    An empty source has NULL age and status ``error``.
    """
    as_of_col = utc_instant(as_of)
    warn_h = warn_after.total_seconds() / 3600.0
    error_h = error_after.total_seconds() / 3600.0
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(F.col(loaded_at)).alias("max_loaded_at"))
                     .select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = ((F.unix_micros(as_of_col) - F.unix_micros(F.col("max_loaded_at")))
           .cast("double") / F.lit(3600.0 * 1e6))
    return (out.withColumn("age_hours", age)
            .withColumn("status", F.when(F.col("age_hours").isNull(), F.lit("error"))
                        .when(F.col("age_hours") <= warn_h, F.lit("pass"))
                        .when(F.col("age_hours") <= error_h, F.lit("warn"))
                        .otherwise(F.lit("error"))))


def raise_on_stale(freshness: DataFrame) -> None:
    """Fail the run when any source is in error (collects one row per source)."""
    stale = [r["table_name"] for r in freshness.where(F.col("status") == "error")
             .select("table_name").collect()]
    if stale:
        raise StaleSource(f"sources past their error limit: {sorted(stale)}")
