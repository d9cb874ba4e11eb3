"""Exact nearest vectors by distributed histogram selection.

For a block of queries every vector is scored. The first passes only count scores:
each task fills a histogram for each query, the histograms are summed, and the bin that
holds the k-th best score becomes the range of the next, finer histogram, until a bin is
one score wide. A last pass then fetches the scores above that threshold and, of those
equal to it, the ones with the smallest ids. No task ever holds or sorts all scores of a
query. Queries go in blocks of bounded size, so what is sent to the tasks is bounded too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import stored
from retail_marts.session import job_folder

#: Queries answered together; with their vectors and histograms they fit any task.
QUERY_BLOCK = 4096
BINS = 512
#: Vectors scored at once.
_STEP = 512


def _matrix(packed: pd.Series, width: int | None = None) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled with zeros, which add nothing to a score."""
    sizes = packed.map(len).to_numpy() // 8
    width = int(max(sizes, default=0)) if width is None else width
    if (sizes == width).all():
        return np.frombuffer(b"".join(packed), "<i8").reshape(len(packed), width)
    out = np.zeros((len(packed), width), np.int64)
    for row, vector in zip(out, packed):
        values = np.frombuffer(vector, "<i8")[:width]
        row[:len(values)] = values
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is used where it is exact."""
    bound = float(abs(queries).max(initial=0)) * float(abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, packed): components as floor(scale * x). Vectors that are NULL, or hold NULL,
    NaN or infinite components, and rows without an id are left out."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    @F.pandas_udf("binary")
    def pack(vector: pd.Series) -> pd.Series:
        return vector.map(lambda v: np.floor(np.asarray(v, float) * scale).astype("<i8").tobytes())

    clean = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
             .where("id is not null and v is not null").where(F.forall("v", finite)))
    return clean.select("id", pack("v").alias("packed"))


def _count_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, low: np.ndarray,
                  high: np.ndarray, width: np.ndarray, k: np.ndarray) -> pd.DataFrame:
    """(query, bin, count): how many scores from ``low`` to below ``high`` lie in each bin of ``width``.
    A task leaves out the bins below its own k-th best score: the k-th best of all can't lie there."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(ids), BINS), np.int64)
        offset = np.arange(len(ids))[:, None] * BINS
        for batch in batches:
            for start in range(0, len(batch), _STEP):
                part = batch.iloc[start:start + _STEP]
                scores = _scores(queries, _matrix(part["packed"], queries.shape[1]))
                there = (scores >= low[:, None]) & (scores < high[:, None]) & (part["id"].to_numpy() != ids[:, None])
                bins = (scores - low[:, None]) // width[:, None]
                seen += np.bincount((bins + offset)[there], minlength=seen.size).reshape(seen.shape)
        above = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1] - seen
        query, bin_ = np.nonzero((seen > 0) & (above < k[:, None]))
        yield pd.DataFrame({"query": query, "bin": bin_, "n": seen[query, bin_]})

    return (vectors.mapInPandas(count, "query long, bin long, n long")
            .groupBy("query", "bin").agg(F.sum("n").alias("n")).toPandas())


def _thresholds(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, largest: int,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query its k-th best score and how many of that score are needed. With fewer
    than k scores, the threshold lies below them all."""
    reach = abs(queries).sum(axis=1) * largest
    low, high, left = -reach, reach + 1, np.full(len(ids), k)
    while True:
        width = np.maximum(1, -(-(high - low) // BINS))
        table = np.zeros((len(ids), BINS), np.int64)
        counts = _count_scores(vectors, ids, queries, low, high, width, left)
        table[counts["query"], counts["bin"]] = counts["n"]
        at_least = np.cumsum(table[:, ::-1], axis=1)[:, ::-1]
        enough = at_least >= left[:, None]
        bin_ = np.where(enough.any(axis=1), BINS - 1 - np.argmax(enough[:, ::-1], axis=1), 0)
        rows = np.arange(len(ids))
        left = left - (at_least[rows, bin_] - table[rows, bin_])
        low = low + bin_ * width
        high = np.minimum(high, low + width)
        if (width == 1).all():
            return low, left


def _smallest_ids(found: pd.DataFrame, need: np.ndarray) -> pd.DataFrame:
    found = found.sort_values(["query", "vec_id"])
    return found[found.groupby("query").cumcount().to_numpy() < need[found["query"].to_numpy()]]


def _fetch(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, threshold: np.ndarray,
           need: np.ndarray) -> DataFrame:
    """(query_id, vec_id, score) above each query's threshold, and each task's ``need``
    smallest ids at the threshold."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ties = pd.DataFrame({"query": np.empty(0, int), "vec_id": np.empty(0, np.int64)})
        for batch in batches:
            for start in range(0, len(batch), _STEP):
                part = batch.iloc[start:start + _STEP]
                own = part["id"].to_numpy()
                scores = _scores(queries, _matrix(part["packed"], queries.shape[1]))
                other = own != ids[:, None]
                q, v = np.nonzero((scores > threshold[:, None]) & other)
                yield pd.DataFrame({"query_id": ids[q], "vec_id": own[v], "score": scores[q, v]})
                q, v = np.nonzero((scores == threshold[:, None]) & other)
                if len(q):
                    ties = _smallest_ids(pd.concat([ties, pd.DataFrame({"query": q, "vec_id": own[v]})]), need)
        q = ties["query"].to_numpy()
        yield pd.DataFrame({"query_id": ids[q], "vec_id": ties["vec_id"].to_numpy(), "score": threshold[q]})

    return vectors.mapInPandas(fetch, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            scale: int = 64, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each
    query with the other vectors, ties to the smaller id.

    ``is_query`` is a condition on the column ``id``. A query with fewer than ``k`` other
    vectors gets them all. Every row with another id is a candidate, repeated rows too; an
    id that occurs several times asks once, with its smallest vector. Vectors that are
    NULL or hold NULL or non-finite components take no part. No vectors or no queries give
    an empty result.
    """
    spark = vectors.sparkSession
    table = stored(scaled(vectors, id_col, vector_col, scale), "vectors")
    asked = stored(table.where(is_query).groupBy("id").agg(F.min("packed").alias("packed")), "queries")
    blocks = -(-asked.count() // query_block)
    largest = table.mapInPandas(
        lambda batches: (pd.DataFrame({"m": [int(abs(_matrix(b["packed"])).max(initial=0))]}) for b in batches),
        "m long").agg(F.max("m")).first()[0] or 0
    path, schema = job_folder(spark, "work/nearest"), "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if part.empty:
            continue
        ids, queries = part["id"].to_numpy(), _matrix(part["packed"])
        threshold, need = _thresholds(table, ids, queries, largest, k)
        (_fetch(table, ids, queries, threshold, need).withColumn("rank", F.row_number().over(by_score))
         .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
         .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)


def nearest_report(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest other vectors of every ``embeddings`` row whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{location}/embeddings.parquet"), F.col("id") % 20 == 0, 20)


NEAREST_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS e FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.e, c.e) DESC, c.vec_id) AS rank,
       c.vec_id, list_inner_product(q.e, c.e)::BIGINT AS score
FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0 QUALIFY rank <= 20
"""
