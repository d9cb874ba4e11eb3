"""Exact nearest vectors against sorting every score."""

import math
import random
import struct

from pyspark.sql import functions as F

from retail_marts.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string, id string"


def test_nearest_equals_sorting_all_scores(spark):
    rng = random.Random(9)
    vectors = {i: [rng.choice([-1.5, -0.25, 0.0, 0.3, 1.0]) for _ in range(6)] for i in range(400)}
    vectors |= {i: [1.0] * 6 for i in range(400, 460)}  # ties
    rows = [(i, v, "x", "y") for i, v in vectors.items()]
    odd = [(900, None, "x", "y"), (920, [1.0, None] * 3, "x", "y"), (940, [float("nan")] * 6, "x", "y"),
           (960, [float("inf")] * 6, "x", "y"), (None, [1.0] * 6, "x", "y")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = {}
    for r in topk.nearest(table, F.col("id") % 20 == 0, 20, query_block=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    scaled = {i: [math.floor(64 * as_float32(x)) for x in v] for i, v in vectors.items()}
    assert sorted(got) == [i for i in vectors if i % 20 == 0]
    for query, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], v)), i) for i, v in scaled.items() if i != query)
        assert found == [(rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]


def as_float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], "", ""), (1, [2.0], "", ""), (2, [-3.0], "", "")], SCHEMA)
    assert [tuple(r) for r in topk.nearest(few, F.col("id") == 0, 20).orderBy("rank").collect()] == [
        (0, 1, 1, 8192), (0, 2, 2, -12288)]
    assert topk.nearest(few.limit(0), F.col("id") == 0, 20).count() == 0
