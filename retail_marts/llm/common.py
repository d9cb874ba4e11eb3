"""Helpers that the document operators share: work tables in the cluster's shared
folder, and removal of rows from a table of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.session import job_folder

TEXT_KEY = "_text_key"


#: Files for a work table whose number of rows has a bound.
FEW_FILES = 8


def stored(df: DataFrame, name: str, bounded: bool = False) -> DataFrame:
    """``df`` written once below the folder in ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before, and the planner knows the
    table's real size when it chooses between broadcasting and shuffling. Like
    Spark's own checkpoints the files stay until the folder is cleared. ``bounded`` says
    that the table stays small on any input; it then gets a few files instead of one for each task.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"work/{name}")
    (df.coalesce(FEW_FILES) if bounded else df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Texts that a task turns into Python objects at a time.
SLICE_ROWS = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that a task holds few texts and results at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def with_results(kept: pa.RecordBatch, rows: Iterable[tuple], names: list[str],
                 types: list[pa.DataType]) -> pa.RecordBatch:
    """``kept`` with a column more for each of ``names``; ``rows`` has a tuple for each row.
    What is kept, such as ids, goes through unread."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [*kept.columns, *(pa.array(column, kind) for column, kind in zip(columns, types))],
        names=[*kept.schema.names, *names])


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first of ``wanted_1``, ``wanted_2``... that ``df`` has no column of."""
    taken, name, n = {c.lower() for c in df.columns}, wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def text_key(text_col: str = "text"):
    """A 64-bit key of the exact text; with the document's id it names a row's content."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def frequent_from(counts: DataFrame, column: str, most: int) -> int:
    """The least count from which on ``counts`` has at most ``most`` rows.

    Those rows are few enough to travel with the tasks, whatever the corpus; each of the
    others is rare among all, so a join by its key is even. Counts are grouped by size first,
    so only some hundred numbers reach the driver."""
    sizes = (counts.groupBy(F.floor(F.log2(column) * 16).alias("size"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("least")).orderBy(F.desc("size")).collect())
    found, rows = (1 << 63) - 1, 0
    for size in sizes:
        rows += size["rows"]
        if rows > most:
            break
        found = size["least"]
    return found


def keep_chosen(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with the columns of ``docs``.

    ``decisions`` has a row for each row of ``docs``: the id column, ``_text_key``
    and ``kept``. Rows alike in id and text are interchangeable: where one of them is
    kept and others are not, one stays.
    """
    per_key = (decisions.groupBy(F.col(id_col).alias("_id"), F.col(TEXT_KEY).alias("_key"))
               .agg(F.sum(F.col("kept").cast("long")).alias("_keep"), F.count(F.lit(1)).alias("_rows"))
               .where("_keep < _rows"))
    changed = stored(per_key, "rows_to_drop")
    key = free_name(docs, "_key_of_text")
    keyed = docs.withColumn(key, text_key(text_col))

    def same(side: DataFrame):
        return keyed[id_col].eqNullSafe(side["_id"]) & (keyed[key] == side["_key"])

    out = keyed.join(changed, same(changed), "left_anti").select(*docs.columns)
    partly = changed.where("_keep > 0")
    if partly.isEmpty():
        return out
    return out.unionByName(keyed.join(partly, same(partly), "left_semi")
                           .dropDuplicates([id_col, key]).select(*docs.columns))
