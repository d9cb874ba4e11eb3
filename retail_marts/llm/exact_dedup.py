"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after lower-casing the letters A to Z; a NULL
text equals an empty one. Three keys, each dearer than the one before, narrow the
search: the length in bytes, a hash of the first characters, and a SHA-256 of the whole
text. A text is hashed in full only while its cheaper keys still match another row's.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_marts.llm.common import TEXT_KEY, keep_chosen, stored, text_key

PREFIX_CHARS = 256


@F.pandas_udf(StringType())
def folded_sha256(text: pd.Series) -> pd.Series:
    """Lowercase hex SHA-256 of the text with A to Z lower-cased; NULL stays NULL."""
    return text.map(lambda t: None if t is None else hashlib.sha256(t.encode().lower()).hexdigest())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``_text_key``.

    Of equal texts the row with the largest id stays; a NULL id is the smallest, and of
    repeated rows that tie for the largest one stays. ``text_sha256`` is NULL for texts
    that need no full hash, unless ``digest_all`` asks for every text's digest. An empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), text.alias("_text"), F.octet_length(text).alias("_length"))
    # Lower-casing A to Z keeps the length, and texts that agree after it agree after lower().
    prefix = F.xxhash64(F.lower(F.substring("_text", 1, PREFIX_CHARS))).alias("_prefix")
    lengths = stored(keyed.groupBy("_length").count().where("count > 1").select("_length"),
                     "repeated_lengths", bounded=True)  # no more rows than the longest text has bytes
    suspects = stored(keyed.join(lengths, "_length", "left_semi").groupBy("_length", prefix)
                      .count().where("count > 1").select("_length", "_prefix", F.lit(True).alias("_suspect")),
                      "repeated_prefixes")

    rows = keyed.select(id_col, "_length", prefix, F.xxhash64("_text").alias(TEXT_KEY), *(
        [folded_sha256("_text").alias("text_sha256")] if digest_all else ["_text"]))
    rows = rows.join(suspects, ["_length", "_prefix"], "left")
    if not digest_all:
        rows = rows.withColumn("text_sha256", folded_sha256(F.when(F.col("_suspect"), F.col("_text"))))
    hashed = stored(rows.select(id_col, TEXT_KEY, "text_sha256", "_suspect",
                                F.monotonically_increasing_id().alias("_row")), "text_hashes")

    groups = stored(hashed.where("_suspect").groupBy("text_sha256")
                    .agg(F.max(F.struct(id_col, "_row")).alias("_keep"), F.count(F.lit(1)).alias("_size"))
                    .where("_size > 1").withColumnRenamed("text_sha256", "_sha"), "copy_groups")
    joined = hashed.join(groups, hashed["text_sha256"] == groups["_sha"], "left")
    alone = F.col("_size").isNull()
    return joined.select(
        id_col,
        F.when(alone, F.col(id_col)).otherwise(F.col(f"_keep.{id_col}")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_keep._row"))).alias("kept"),
        "text_sha256", TEXT_KEY)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    return keep_chosen(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)


def duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: the row that stays for its text, the size of its
    group, whether it stays itself, and the digest of its text."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return exact_duplicates(docs, digest_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


DUPLICATE_REPORT_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER g AS kept, text_sha256
FROM hashed WINDOW g AS (PARTITION BY text_sha256)
"""
