"""A character n-gram model with modified Kneser-Ney smoothing, counted by Spark.

Texts are read sentence by sentence, and equal sentences are counted once: a text copied a
thousand times says no more about a language than one copy. The model holds a probability
for every n-gram of the corpus, so what is scored with the corpus it was counted on never
needs a shorter one. The most frequent n-grams travel with the tasks as sorted arrays of
hashes, the rest are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import frequent_from, slices, stored

#: Characters in an n-gram: one that is predicted, and those before it.
ORDER = 5
#: Most n-grams that travel with the tasks, twelve bytes each.
FREQUENT_NGRAMS = 1_000_000
#: Characters counted at a time by a task, and dealt out at a time.
BLOCK_CHARS, DEALT_CHARS = 3_000_000, 12_000_000
#: Characters that one task counts in all, about.
TASK_CHARS = 16_000_000

_SENTENCE_END = re.compile(rb"(?<=[.!?])[ \t-\r]+|\n")
_START = "\n" * (ORDER - 1)
_FACTORS = np.random.default_rng(2024).integers(1, 1 << 63, ORDER, np.uint64) * np.uint64(2) + np.uint64(1)


def sentences(text: str | None) -> list[str]:
    """Sentences and lines of a text, white space as single spaces; none that are empty."""
    parts = (b" ".join(part.split()) for part in _SENTENCE_END.split((text or "").encode()))
    return [part.decode() for part in parts if part]


def ngram_hashes(parts: Iterable[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The sentences as one text, and the places and hashes of their n-grams in it, one for
    each character. The first characters of a sentence follow line feeds."""
    text = "".join(_START + part for part in parts)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    size = max(len(codes) - ORDER + 1, 0)
    hashes = np.zeros(size, np.uint64)
    for i, factor in enumerate(_FACTORS):
        hashes += codes[i:i + size] * factor
    places = np.flatnonzero(codes[ORDER - 1:] != 10)
    return text, places, hashes[places]


def _hash(sentence: str) -> int:
    return xxhash.xxh64_intdigest(sentence)


def count_ngrams(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(ngram, count) over all different sentences.

    Equal sentences meet in one task. Sentences with the same destination travel compressed
    together; a task keeps only hashes of those that it has counted."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text_col).alias("text"))
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // TASK_CHARS + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts):
            packer, dealt = zstandard.ZstdCompressor(), {}
            for part in parts:
                dealt.setdefault(_hash(part) % tasks, []).append(part)
            names = ["task", "sentences"]
            yield pa.RecordBatch.from_arrays([
                pa.array(list(dealt), pa.int64()),
                pa.array([packer.compress("\n".join(group).encode()) for group in dealt.values()], pa.binary())], names)

        parts, size = set(), 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                parts.update(sentences(text))
                size += len(text or "")
                if size > DEALT_CHARS:
                    yield from packed(parts)
                    parts, size = set(), 0
        yield from packed(parts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(parts):
            text, places, hashes = ngram_hashes(parts)
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            return pd.DataFrame({"ngram": [text[i:i + ORDER] for i in places[first].tolist()], "count": counts})

        seen, parts, size = set(), [], 0
        for batch in batches:
            for group in batch["sentences"]:
                for part in zstandard.ZstdDecompressor().decompress(group).decode().split("\n"):
                    if (key := _hash(part)) not in seen:
                        seen.add(key)
                        parts.append(part)
                        size += len(part)
                if size > BLOCK_CHARS:
                    yield counted(parts)
                    parts, size = [], 0
        if parts:
            yield counted(parts)

    dealt = texts.mapInArrow(deal, "task long, sentences binary").repartition(tasks, "task")
    return (dealt.select("sentences").mapInPandas(count, "ngram string, count long")
            .groupBy("ngram").agg(F.sum("count").alias("count")))


def _discounts(seen: list[int]) -> list[float]:
    """What is taken off counts of one, two, and three or more, by how many n-grams were seen
    once, twice, three and four times."""
    share = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.0
    return [min(max(n - (n + 1) * share * seen[n] / seen[n - 1] if seen[n - 1] else 0.0, 0.0), float(n)) for n in (1, 2, 3)]


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(ngram, count, probability): of the last character after the others.

    Shorter n-grams count by how many different characters they follow. Each order is mixed
    with the one below, and the shortest with an even chance for every character seen."""
    counts = stored(counts, "ngram_counts")
    shorter = (counts.select(F.inline(F.array(*(F.struct(
                   F.lit(n).alias("n"), F.substring("ngram", ORDER - n + 1, n).alias("ngram"),
                   F.substring("ngram", ORDER - n, 1).alias("before")) for n in range(1, ORDER)))))
               .distinct().groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count")))
    types = stored(counts.select(F.lit(ORDER).alias("n"), "ngram", "count").unionByName(shorter), "ngram_types")
    seen = {row[0]: row[1:] for row in types.groupBy("n").agg(
        *(F.count_if(F.col("count") == n) for n in range(1, 5)), F.count(F.lit(1))).collect()}
    amounts = [amount for n in range(1, ORDER + 1) for amount in _discounts(seen.get(n, (0,) * 5))]
    discount = F.get(F.array(*map(F.lit, amounts)), (3 * (F.col("n") - 1) + F.least("count", F.lit(3)) - 1).cast("int"))

    keyed = types.withColumn("discount", discount).withColumn("context", F.expr("substring(ngram, 1, n - 1)"))
    contexts = keyed.groupBy("n", "context").agg(F.sum("count").alias("total"), F.sum("discount").alias("freed"))
    orders = stored(keyed.join(contexts, ["n", "context"]).select(
        "n", "ngram", "count", ((F.col("count") - F.col("discount")) / F.col("total")).alias("own"),
        (F.col("freed") / F.col("total")).alias("left")), "ngram_orders")

    found = orders.where(F.col("n") == ORDER).select("ngram", "count", F.col("own").alias("probability"), "left")
    for n in range(ORDER - 1, 0, -1):
        lower = orders.where(F.col("n") == n).select(F.col("ngram").alias("suffix"), "own", F.col("left").alias("lower"))
        found = found.join(lower, F.substring("ngram", ORDER - n + 1, n) == F.col("suffix")).select(
            "ngram", "count", (F.col("probability") + F.col("left") * F.col("own")).alias("probability"),
            (F.col("left") * F.col("lower")).alias("left"))
    even = 1.0 / max(seen.get(1, (0,) * 5)[4], 1)
    return stored(found.select("ngram", "count", (F.col("probability") + F.col("left") * even).alias("probability")),
                  "ngram_model")


def perplexity(texts: DataFrame, model: DataFrame, row_col: str, text_col: str = "text") -> DataFrame:
    """(row, ``log_perplexity``): the mean over all characters, for each row of ``texts`` with
    any. ``row_col`` tells the rows apart; ``model`` was counted on these texts, or more."""
    is_frequent = F.col("count") >= frequent_from(model, "count", FREQUENT_NGRAMS)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.frombuffer("".join(batch["ngram"]).encode("utf-32-le"), "<u4").reshape(-1, ORDER)
            yield pd.DataFrame({"hash": (codes.astype(np.uint64) * _FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64),
                                "cost": -np.log(batch["probability"])})

    known = (model.where(is_frequent).select("ngram", "probability")
             .mapInPandas(hashed, "hash long, cost float").toArrow())
    hashes = known["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes = np.r_[hashes[order], np.uint64((1 << 64) - 1)]
    costs = np.r_[known["cost"].to_numpy()[order], np.float32(0)]
    # Where the hashes with each beginning start: hashes are even, so a search from there takes a step or two.
    shift = np.uint64(64 - max(len(hashes).bit_length(), 1))
    starts = np.searchsorted(hashes, np.arange(1 << 64 - int(shift), dtype=np.uint64) << shift).astype(np.int32)

    def places_of(wanted: np.ndarray) -> np.ndarray:
        at = starts[wanted >> shift]
        behind = np.flatnonzero(hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[hashes[at[behind]] < wanted[behind]]
        return at

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, text in zip(batch["row"], batch["text"]):
                whole, places, wanted = ngram_hashes(sentences(text))
                if len(wanted):
                    at = places_of(wanted)
                    hit = hashes[at] == wanted
                    others = [whole[i:i + ORDER] for i in places[~hit].tolist()]
                    rows.append((row, len(wanted), float(costs[at[hit]].sum(dtype=float)), others))
            yield pd.DataFrame(rows, columns=["row", "chars", "cost", "others"])

    looked_up = stored(texts.select(F.col(row_col).alias("row"), F.col(text_col).alias("text")).mapInPandas(
        look_up, "row long, chars long, cost double, others array<string>"), "looked_up_ngrams")
    others = (looked_up.select("row", F.explode("others").alias("ngram")).join(model.where(~is_frequent), "ngram")
              .select("row", F.lit(0).cast("long").alias("chars"), (-F.log("probability")).alias("cost")))
    return (looked_up.select("row", "chars", "cost").unionByName(others).groupBy("row")
            .agg((F.sum("cost") / F.sum("chars")).alias("log_perplexity")).withColumnRenamed("row", row_col))
