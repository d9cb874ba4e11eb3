"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   tie_break: Sequence[str] = (), method: str = "aggregate") -> DataFrame:
    """Keep the newest row per key: greatest ``order_by`` (NULLs last), ties to the
    greatest ``tie_break``.

    ``method="aggregate"`` (default) takes ``max(struct(order_by, tie_break, rest))``
    per key. It aggregates map-side before the shuffle, so a key that holds a
    large share of the rows never lands whole in one task. ``method="window"``
    is the classic ``row_number() = 1`` form; Spark plans it with a
    ``WindowGroupLimit`` on both sides of the shuffle.

    In Spark's ordering a NULL struct field sorts below every value, so the
    aggregate form also puts NULL times last.
    """
    keys = list(keys)
    ranked = list(order_by) + [c for c in tie_break if c not in order_by]
    if method == "window":
        w = Window.partitionBy(*keys).orderBy(
            *[F.col(c).desc_nulls_last() for c in ranked])
        return (df.withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == 1).drop("_rn"))
    if method != "aggregate":
        raise ValueError(f"unknown method {method!r}")
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(ranked)]
    fields += [F.col(c) for c in rest]
    if not ranked and not rest:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(ranked)]
    out += [F.col(f"_best.{c}").alias(c) for c in rest]
    return best.select(*out).select(*df.columns)
