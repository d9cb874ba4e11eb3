"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; a bit is set when more than half of the text's shingle
hashes have it set. Fingerprints that differ in few bits are linked, and linked ones
form a component.

Finding the links takes three steps, none of which compares everything with everything:

* Only different fingerprints take part, so thousands of copies count once.
* Fingerprints within ``d`` bits of each other agree on at least one of ``d + 1`` blocks
  of bits, so each is dealt to one cell for each block value. A cell that would be too
  large is cut into parts, and each pair of parts gets a cell of its own.
* In a cell the fingerprints are sorted by Gray rank, which puts similar ones side by
  side. Neighbours share a node that keeps the bits on which all its members agree; an
  upper node factors out what its lower nodes have in common. A search adds up the
  differences on the way down and drops a whole group once they exceed the limit.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.common import TEXT_KEY, keep_chosen, stored, text_key
from retail_marts.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints in one part of a cell; a cell compares two parts at most.
PART_ROWS = 2048
#: Members of a lowest node, and lower nodes under an upper one.
FAN_OUT = 8
#: Rows of several cells that are searched in one call, about.
CALL_ROWS = 16384
_BLOCK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, unsigned; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(words_per_shingle))))
        total = len(words) - words_per_shingle + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        n = min(_BLOCK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, n), repeat(42)), "<u8", n)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: its id, ``_text_key`` and ``bits``, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def bits(text: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, words_per_shingle) for t in text], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select(id_col, text_key(text_col).alias(TEXT_KEY), bits(text_col).alias("bits"))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The position of each 64-bit word in Gray order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A hierarchy of shared bit patterns over the fingerprints of one or more cells.

    A level is a pair of arrays: each node's pattern, and the bits on which its members
    agree while those of the node above don't. The top level has one node for each cell.
    """

    def __init__(self, bits: np.ndarray, cell: np.ndarray, fan_out: int = FAN_OUT):
        self.order = np.lexsort((gray_rank(bits), cell))
        all_set = any_set = bits[self.order]
        cell = cell[self.order]
        self.levels, self.children = [(all_set, np.full(len(cell), ~np.uint64(0)))], []
        while True:
            first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            in_cell = np.arange(len(cell)) - np.repeat(first, np.diff(np.r_[first, len(cell)]))
            starts = np.flatnonzero(in_cell % fan_out == 0)
            counts = np.diff(np.r_[starts, len(cell)])
            all_set, any_set = np.bitwise_and.reduceat(all_set, starts), np.bitwise_or.reduceat(any_set, starts)
            agreed = all_set | ~any_set
            pattern, below = self.levels[-1]
            self.levels[-1] = pattern, below & ~np.repeat(agreed, counts)
            self.levels.append((all_set, agreed))
            self.children.append((starts, counts))
            cell = cell[starts]
            if len(starts) == len(first):
                break
        self.cells = cell

    def search(self, queries: np.ndarray, cell: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, member position) in the same cell that differ in at most ``most`` bits."""
        node = np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)
        query = np.flatnonzero(self.cells[node] == cell)
        node, differences = node[query], np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            pattern, own = self.levels[level]
            differences = differences + np.bitwise_count((queries[query] ^ pattern[node]) & own[node])
            near = differences <= most
            query, node, differences = query[near], node[near], differences[near]
            if level:
                starts, counts = self.children[level - 1]
                n = counts[node]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                node = np.repeat(starts[node], n) + step
                query, differences = np.repeat(query, n), np.repeat(differences, n)
        return query, self.order[node]


def _join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Joins the trees in ``root`` that pairs (a, b) connect; returns the pairs that did it."""
    used = []
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return used
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        _, first = np.unique(high, return_index=True)  # each tree hangs below one with a smaller root
        root[high[first]] = low[first]
        used.append(np.stack([a[first], b[first]]))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def spanning_links(bits: np.ndarray, cell: np.ndarray, asks: np.ndarray, answers: np.ndarray,
                   most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that pairs within ``most`` bits connect, fewer than there
    are rows. Pairs lie in one ``cell``; one side ``asks`` and the other ``answers``."""
    members, queries = np.flatnonzero(answers), np.flatnonzero(asks)
    root, used = np.arange(len(bits)), [np.empty((2, 0), int)]
    if len(members) and len(queries):
        index = GrayIndex(bits[members], cell[members])
        for start in range(0, len(queries), 512):  # bounds the pairs held at once
            block = queries[start:start + 512]
            q, m = index.search(bits[block], cell[block], most)
            used += _join_trees(root, block[q], members[m])
    a, b = np.concatenate(used, axis=1)
    return bits[a], bits[b]


def _deal(rows: DataFrame, width: int, max_bits: int) -> DataFrame:
    """(bits, cell, rest): each row once for each block of the lowest ``width`` bits of ``rest``.

    Of one block more than the bits that may differ, at least one agrees, so all that is near
    shares a new cell. The block moves to the top of ``rest``, and the other bits below it."""
    edges = [width * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(*(F.struct(
        F.xxhash64("cell", F.lit(i), F.shiftrightunsigned("rest", low).bitwiseAND(F.lit((1 << (high - low)) - 1))).alias("cell"),
        F.shiftleft("rest", 64 - high).bitwiseOR(F.shiftrightunsigned("rest", high)).alias("rest"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))))
    return rows.select("bits", F.inline(blocks))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) between different fingerprints in column ``bits`` of ``distinct``,
    enough of them to connect all that differ in at most ``max_bits`` bits."""
    dealt = _deal(distinct.select("bits", F.lit(0).cast("long").alias("cell"), F.col("bits").alias("rest")), 64, max_bits)
    sizes = stored(dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                   .withColumnRenamed("cell", "_cell"), "first_cells", bounded=True)  # one row for each value of a block
    dealt = dealt.join(sizes, F.col("cell") == F.col("_cell")).drop("_cell")
    # The block that agrees is part of the cell; of the other bits again some block agrees.
    others = 64 - 64 // (max_bits + 1)
    dealt = (dealt.where(F.col("_n") <= part_rows).select("bits", "cell")
             .unionByName(_deal(dealt.where(F.col("_n") > part_rows).drop("_n"), others, max_bits).select("bits", "cell")))
    cells = stored(dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                   .select(F.col("cell").alias("_cell"), F.ceil(F.col("_n") / part_rows).alias("_parts"), "_n"), "cells")
    rows = cells.agg(F.sum(F.col("_n") * F.col("_parts"))).first()[0] or 0
    calls = rows // CALL_ROWS + 1  # cells that one call searches together

    dealt = dealt.join(cells, F.col("cell") == F.col("_cell"))
    part = F.pmod(F.xxhash64("bits"), F.col("_parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    dealt = dealt.withColumn("part", part).select("bits", "cell", "part", F.inline(pairs))
    cell = F.xxhash64("cell", "low", "high")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(rows["bits"].to_numpy().view(np.uint64), rows["cell"].to_numpy(),
                              rows["asks"].to_numpy(), rows["answers"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (dealt.select("bits", cell.alias("cell"), (F.col("part") == F.col("low")).alias("asks"),
                         (F.col("part") == F.col("high")).alias("answers"))
            .groupBy(F.pmod("cell", F.lit(calls)).alias("call")).applyInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: the id, ``_text_key``, ``bits``, ``component_id`` (the
    smallest id that can be reached over links, its own included) and ``kept``, true
    for one row of each component, which has that id.

    Texts that are NULL, empty or blank have fingerprint 0 and are linked like others.
    NULL ids don't count for ``component_id`` unless a component has no other. Repeated
    rows share a component. An empty table gives an empty result; other columns are
    ignored.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words_per_shingle)
                  .withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                           F.col("_row").alias("row")))
    distinct = stored(rows.groupBy("bits").agg(first.alias("first")), "distinct_fingerprints")
    links = stored(fingerprint_links(distinct.select("bits"), max_bits).distinct(), "fingerprint_links")
    # Nodes are named by their first row, so the smallest name in a component holds its smallest id.
    of_a = distinct.select(F.col("bits").alias("a"), F.col("first").alias("first_a"))
    of_b = distinct.select(F.col("bits").alias("b"), F.col("first").alias("first_b"))
    found = connected_components(stored(links.join(of_a, "a").join(of_b, "b").select(
        F.col("first_a").alias("a"), F.col("first_b").alias("b")), "row_links"))
    groups = stored(distinct.join(found, distinct["first"] == found["node"], "left").select(
        F.col("bits").alias("_bits"), F.coalesce("component", "first").alias("_first")), "groups")
    return (rows.join(groups, rows["bits"] == groups["_bits"])
            .select(id_col, TEXT_KEY, "bits", F.col("_first.id").alias("component_id"),
                    (F.col("_row") == F.col("_first.row")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, columns unchanged."""
    return keep_chosen(docs, near_duplicates(docs, id_col, text_col), id_col, text_col)


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: its fingerprint in hexadecimal and its component."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
