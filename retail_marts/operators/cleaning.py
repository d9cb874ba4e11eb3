"""Cleaning replicated rows: soft deletes and typed renames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Flag the replication service sets on rows deleted in the source database.
SOFT_DELETE_FLAG = "_fivetran_deleted"
#: Time at which the replication service landed a row.
SYNCED_AT = "_fivetran_synced"


def live_rows(flag: str = SOFT_DELETE_FLAG) -> Column:
    """Predicate keeping rows whose soft-delete flag is false or NULL.

    Written null-safely (``NOT (flag <=> true)``) so that Parquet receives it as a
    pushed filter, unlike ``NOT coalesce(flag, false)``.
    """
    return ~F.col(flag).eqNullSafe(F.lit(True))


def drop_soft_deleted(df: DataFrame, flag: str = SOFT_DELETE_FLAG) -> DataFrame:
    """Drop rows flagged deleted; keep false and NULL."""
    return df.where(live_rows(flag))


def cast_rename(df: DataFrame, spec: Mapping[str, tuple[str | Column, str | None]]) -> DataFrame:
    """One projection that selects, casts and renames: ``{out: (in, type or None)}``.

    A ``None`` type copies the input column as it is, so nested payloads pass
    through untouched. Casts use Spark's ANSI rules: a bad value fails the job.
    """
    cols = []
    for out, (src, dtype) in spec.items():
        c = F.col(src) if isinstance(src, str) else src
        cols.append((c.cast(dtype) if dtype else c).alias(out))
    return df.select(*cols)
