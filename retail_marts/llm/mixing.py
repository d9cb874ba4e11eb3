"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in random order, queued twice so that a source
smaller than its share can be repeated. A document's virtual finish time is the number
of words queued in its source up to and including it, divided by the source's target.
Served in that order over all sources, the queues advance in proportion to their
targets, and the mix is cut where the total budget is spent.

Running totals never need one source, or the whole table, in a single task: rows are
dealt into ranges of their order, the sums of the ranges give each range's start, and
only the rows within a range are added up one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import TEXT_KEY, free_name, stored, text_key

#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word in the corpus, and most uses of one document.
BUDGET = 1.5
MOST_USES = 2
#: Ranges that a source's running total is split into, for each million rows.
RANGES = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, newline, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float = BUDGET, most: int = MOST_USES,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), a row for each source.

    Sources share ``budget`` times all words by weight; none gets more than ``most`` times
    its size, and what it can't take is shared among the others in the same way. In order
    of size for its weight, a source is full as long as the budget left for it and the
    later ones covers it; the first that isn't full sets the share of all later ones.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(listed) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", weight).withColumn("limit", (most * F.col("source_size")).cast("double"))
            .withColumn("level", level)
            .withColumn("open", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")))
                        .over(everything))
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("open") * F.col("weight"), "limit"))
                    .alias("target")))


def running_total(rows: DataFrame, group: list[str], range_col: str, order: list[str], value: str,
                  out: str) -> DataFrame:
    """``rows`` plus ``out``, the sum of ``value`` over the rows of ``group`` up to each row.

    ``range_col`` numbers ranges of the order ``order``; ranges of a group follow each
    other. A window runs within a range, and another over one row for each range."""
    sums = rows.groupBy(*group, range_col).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sums.select(*(F.col(c).alias(f"_{c}") for c in [*group, range_col]),
                                F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")), "range_starts",
                    bounded=True)
    within = Window.partitionBy(*group, range_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.sum(value).over(within))
    same = local[range_col] == starts[f"_{range_col}"]
    for c in group:
        same = same & local[c].eqNullSafe(starts[f"_{c}"])
    return (local.join(starts, same).withColumn(out, F.col("_start") + F.col("_local"))
            .select(*rows.columns, out))


def _uses(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """How often the mix uses the rows that are alike in id, text and source, with their number in ``copies``."""
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias(TEXT_KEY),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    units = stored(rows.groupBy("id", TEXT_KEY, "source", "size").agg(F.count(F.lit(1)).alias("copies"))
                   .withColumn("words", F.col("size") * F.col("copies")), "sized")
    targets = stored(source_targets(units.groupBy("source").agg(F.sum("words").alias("source_size"))), "targets",
                     bounded=True)
    target = targets.select(F.col("source").alias("_source"), "source_size", "target")
    known = units.join(target, units["source"].eqNullSafe(target["_source"])).drop("_source")

    ranges = RANGES * (1 + units.count() // 1_000_000)
    turns = (known.select("*", F.explode(F.sequence(F.lit(1), F.lit(MOST_USES))).alias("turn"))
             .withColumn("place", F.pmod(F.xxhash64("id", TEXT_KEY, "turn", F.lit(seed)), F.lit(1 << 40)))
             .withColumn("range", F.col("turn") * ranges + F.floor(F.col("place") * ranges / (1 << 40))))
    queued = running_total(turns, ["source"], "range", ["place", "id", TEXT_KEY], "words", "queued")
    timed = stored(queued.withColumn("finish", F.when(F.col("target") > 0, F.col("queued") / F.col("target"))
                                     .otherwise(0.0)).drop("range", "queued"), "finish_times")
    # Between two finish times the sources queue words in proportion to their targets, so these ranges are even.
    timed = timed.withColumn("range", F.floor(F.col("finish") * ranges))
    served = running_total(timed, [], "range", ["finish", "source", "id", TEXT_KEY, "turn"], "words", "served")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    return (served.groupBy("id", TEXT_KEY, "source", "size", "copies", "source_size", "target")
            .agg(F.sum((F.col("served") <= budget).cast("int")).alias("uses")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """How often the mix uses each document: the id, ``source``, ``size``, ``source_size``,
    ``target`` (of the source) and ``uses`` (0, 1 or 2), for each row of ``docs``.

    A NULL source is a source of its own, the last one; a NULL text has size 0. Rows alike in id,
    source and text are used equally often. The order comes from hashes of id and text, so
    reruns agree. An empty table gives an empty result; other columns are ignored.
    """
    return _uses(docs, id_col, text_col, source_col, seed).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "uses",
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, columns unchanged, each as often as the mix uses it."""
    used = _uses(docs, id_col, text_col, source_col, seed).where("uses > 0").select(
        F.col("id").alias("_id"), F.col(TEXT_KEY).alias("_key"), F.col("source").alias("_source"), "uses")
    key = free_name(docs, "_key_of_text")
    keyed = docs.withColumn(key, text_key(text_col))
    same = (keyed[id_col].eqNullSafe(used["_id"]) & (keyed[key] == used["_key"])
            & keyed[source_col].eqNullSafe(used["_source"]))
    picked = keyed.join(used, same).select(
        *(keyed[c] for c in docs.columns), F.explode(F.sequence(F.lit(1).cast("long"), used["uses"])).alias(key))
    return picked.select(*docs.columns)


def mix_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: its size in words, its source's size and target, and
    the words that the mix takes of it."""
    mixed = mix_sources(spark.read.parquet(f"{location}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("uses")).alias("taken"))
