"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Byte offsets at which tokens of both end cut a text into groups. A long text is tokenized
in sections, each in a task of its own. A section knows its groups only between the first
and the last offset that both tokenizers share in it; the tokens before and after stay
open. :func:`joined` closes what two neighbouring sections have open between them. It is
associative, so the sections of one text are joined in a tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.bpe import SPLIT_PATTERN
from retail_marts.llm.common import frequent_from, slices, stored, with_results

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Longer texts are tokenized in sections of about this many characters.
SECTION_CHARS = 50_000
#: Sections joined by one task in each round.
FAN_IN = 16
#: Most token pairs whose counts travel with the tasks; the rest are joined by Spark.
FREQUENT_PAIRS = 500_000
#: Texts in one batch of results.
BATCH_ROWS = 500
#: A pair of ids is kept as one number, the second tokenizer's id in the lower bits.
ID_BITS = 24

#: The split pattern of the first tokenizer ends a match here, whatever follows.
_BETWEEN_MATCHES = regex.compile(r"(?<=\S)(?=[ \n])|(?<=\p{L})(?=[^\s\p{L}])")


class Closed(NamedTuple):
    """Whole groups: how many, as text, and how often each pair of ids is linked in them."""

    groups: int
    text: str
    pairs: np.ndarray
    links: np.ndarray


class Fragment(NamedTuple):
    """A stretch of one text. ``head`` and ``tail`` are open tokens, rows of (tokenizer,
    id, start, end); where no offset is shared, ``closed`` is None and all are in ``head``."""

    n_first: int
    n_second: int
    head: np.ndarray
    closed: Closed | None
    tail: np.ndarray


class Tokenizers:
    """Both tokenizers, made from the contents of their files: a byte-level BPE vocabulary
    in JSON, and a sentencepiece model."""

    def __init__(self, first: bytes, second: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        described = json.loads(first)
        special = {token["content"] for token in described["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in described["model"]["vocab"].items() if token not in special}
        self._first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

        model = sentencepiece_model_pb2.ModelProto.FromString(second)
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their space
        self._second = SentencePieceProcessor(model_proto=model.SerializeToString())
        pieces = [piece.piece for piece in model.pieces]
        self._second_bytes = [bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6
                              else piece.replace("▁", " ").encode() for piece in pieces]
        self._inside_pieces = {piece[i:i + 2].replace("▁", " ") for piece in pieces for i in range(len(piece) - 1)}

        self._first_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self._first_size[list(ranks.values())] = [len(token) for token in ranks]
        self._second_size = np.array([len(piece) for piece in self._second_bytes])
        self.ids = max(len(self._first_size), len(pieces))
        self.labels = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def first(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the offsets at which they end."""
        ids = np.array(self._first.encode_ordinary(text), np.int64)
        return ids, self._first_size[ids].cumsum()

    def second(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """As :meth:`first`; None if the tokens don't give the text back."""
        found = self._second.encode(text)
        if b"".join(map(self._second_bytes.__getitem__, found)) != text.encode():
            return None
        ids = np.array(found, np.int64)
        return ids, self._second_size[ids].cumsum()

    def cuts(self, text: str, at_least: int) -> Iterator[tuple[int, int]]:
        """Places for sections: one where no token of the first tokenizer can cross, and one
        for the second. They needn't agree."""
        start = at_least
        while start < len(text):
            match = _BETWEEN_MATCHES.search(text, start)
            first = match.start() if match else len(text)
            second = next((i for i in range(start, len(text)) if text[i - 1:i + 1] not in self._inside_pieces),
                          len(text))
            start = max(first, second) + at_least
            if min(first, second) < len(text):
                yield first, second
        yield len(text), len(text)


def _closed(kit: Tokenizers, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Closed:
    """The groups of tokens that cover the same bytes and end together."""
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    ends = np.union1d(a_ends, b_ends)  # each stretch between two ends links one token of each kind
    linked = (a[np.searchsorted(a_ends, ends)] << ID_BITS) + b[np.searchsorted(b_ends, ends)]
    pairs, links = np.unique(linked, return_counts=True)
    a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
    labels = np.empty(len(a) + len(b), np.int64)
    labels[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + kit.ids * np.isin(a_ends, shared)
    labels[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * kit.ids * np.isin(b_ends, shared)
    return Closed(len(shared), "".join(map(kit.labels.__getitem__, labels.tolist())), pairs, links)


def _both(one: Closed, other: Closed) -> Closed:
    pairs, place = np.unique(np.concatenate([one.pairs, other.pairs]), return_inverse=True)
    links = np.bincount(place, np.concatenate([one.links, other.links]), len(pairs)).astype(np.int64)
    return Closed(one.groups + other.groups, one.text + other.text, pairs, links)


def _split(kit: Tokenizers, tokens: np.ndarray) -> tuple[np.ndarray, Closed | None, np.ndarray]:
    """(head, closed, tail) of open tokens."""
    a, b = tokens[tokens[:, 0] == 0], tokens[tokens[:, 0] == 1]
    shared = np.intersect1d(a[:, 3], b[:, 3])
    if not len(shared):
        return tokens, None, tokens[:0]
    end = tokens[:, 3]
    inner_a, inner_b = (x[(x[:, 3] > shared[0]) & (x[:, 3] <= shared[-1])] for x in (a, b))
    closed = _closed(kit, inner_a[:, 1], inner_a[:, 3], inner_b[:, 1], inner_b[:, 3])
    return tokens[end <= shared[0]], closed, tokens[end > shared[-1]]


def _tokens(kind: int, ids: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    return np.column_stack([np.full(len(ids), kind), ids, start + np.r_[0, ends][:-1], start + ends]).astype(np.int64)


def section(kit: Tokenizers, first: str, first_start: int, second: str, second_start: int) -> Fragment | None:
    """The fragment of one section, given as each tokenizer's part of the text with the
    offset of its first byte. None if the tokens don't give the text back."""
    found = kit.second(second)
    if found is None:
        return None
    a, b = _tokens(0, *kit.first(first), first_start), _tokens(1, *found, second_start)
    return Fragment(len(a), len(b), *_split(kit, np.concatenate([a, b])))


def joined(kit: Tokenizers, left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """The fragment of two neighbouring stretches; None, a failed one, spreads."""
    if left is None or right is None:
        return None
    n_first, n_second = left.n_first + right.n_first, left.n_second + right.n_second
    between = np.concatenate([left.head if left.closed is None else left.tail, right.head])
    head, closed, tail = _split(kit, between)
    if left.closed is None and right.closed is None:
        return Fragment(n_first, n_second, head, closed, tail)
    if closed is None:  # nothing of the right side ends together
        return Fragment(n_first, n_second, left.head, left.closed, head)
    if left.closed is not None:
        closed, head = _both(left.closed, _both(_group(kit, head), closed)), left.head
    if right.closed is not None:
        closed, tail = _both(closed, right.closed), right.tail
    return Fragment(n_first, n_second, head, closed, tail)


def _group(kit: Tokenizers, tokens: np.ndarray) -> Closed:
    """Tokens from one shared offset to the next."""
    a, b = tokens[tokens[:, 0] == 0], tokens[tokens[:, 0] == 1]
    return _closed(kit, a[:, 1], a[:, 3], b[:, 1], b[:, 3])


def whole(kit: Tokenizers, fragment: Fragment | None) -> tuple[int, int, Closed] | None:
    """(tokens of the first kind, of the second, groups) of a fragment that is a whole text."""
    if fragment is None or fragment.closed is None:
        return None
    return fragment.n_first, fragment.n_second, _both(_group(kit, fragment.head), fragment.closed)


def _aligned(kit: Tokenizers, text: str | None) -> tuple[int, int, Closed] | None:
    """The same for a text in one section, where nothing is open."""
    if not text:
        return None
    text = " " + text
    found = kit.second(text)
    if found is None:
        return None
    a, a_ends = kit.first(text)
    return len(a), len(found[0]), _closed(kit, a, a_ends, *found)


RESULT = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, links binary"


def _described(row: int, found: tuple[int, int, Closed] | None, with_text: bool) -> tuple:
    if found is None:
        return (row, 0, 0, 0, 0, "", b"", b"") + ("",) * with_text
    n_a, n_b, closed = found
    text = closed.text[:-1]
    return (row, n_a, n_b, closed.groups, int(closed.links.sum()), hashlib.sha256(text.encode()).hexdigest(),
            _packed(closed.pairs), _packed(closed.links)) + (text,) * with_text


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted or small 64-bit numbers, first bytes first, then second bytes...: files compress that well."""
    return numbers.astype("<i8").view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(column: pd.Series) -> np.ndarray:
    """The numbers of all rows, one row after the other."""
    rows = [np.frombuffer(data, "u1").reshape(8, -1).T for data in column]
    return np.ascontiguousarray(np.concatenate(rows or [np.empty((0, 8), "u1")])).view("<i8").ravel()


def _frames(rows: Iterator[tuple], columns: str) -> Iterator[pd.DataFrame]:
    """Rows in small batches, so that a task holds few results at a time."""
    names, batch = [column.split()[0] for column in columns.split(", ")], []
    for row in rows:
        batch.append(row)
        if len(batch) == BATCH_ROWS:
            yield pd.DataFrame(batch, columns=names)
            batch = []
    if batch:
        yield pd.DataFrame(batch, columns=names)


def align(docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text",
          with_text: bool = False, section_chars: int = SECTION_CHARS) -> DataFrame:
    """Per row of ``docs``: its id, ``row`` (a number of its own), token counts ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, a digest of the groups, and the distinct linked id
    pairs with their links (``pairs``, ``links``).

    Both tokenizers get the text after a space. A group reads ``a1,a2|b1``, groups are joined
    by ``;``; ``with_text`` adds them as column ``groups``. NULL and empty texts, and texts that
    a tokenizer doesn't give back byte for byte, have no tokens. Repeated rows are aligned each;
    an empty table gives an empty result; other columns are ignored.
    """
    with open(first_path, "rb") as first, open(second_path, "rb") as second:
        files = first.read(), second.read()  # about two megabytes, whatever the corpus
    result = RESULT + ", groups string" * with_text
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    is_long = F.coalesce(F.length("text") > section_chars, F.lit(False))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kit = Tokenizers(*files)
        names, kinds = zip(*(column.split() for column in result.split(", ")))
        kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind] for kind in kinds]
        for part in slices(batches):
            rows = [_described(row, _aligned(kit, text), with_text)
                    for row, text in zip(part["row"].to_pylist(), part["text"].to_pylist())]
            yield with_results(part.select(["id"]), rows, names, kinds)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kit = Tokenizers(*files)

        def rows():
            for batch in batches:
                for row, text in zip(batch["row"], batch["text"]):
                    text, a, b, a_start, b_start = " " + text, 0, 0, 0, 0
                    for place, (a_end, b_end) in enumerate(kit.cuts(text, section_chars)):
                        parts = text[a:a_end], text[b:b_end]
                        yield row, place, parts[0], a_start, parts[1], b_start
                        a_start, b_start = a_start + len(parts[0].encode()), b_start + len(parts[1].encode())
                        a, b = a_end, b_end
        yield from _frames(rows(), sections)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kit = Tokenizers(*files)
        yield from _frames(((row, place, pickle.dumps(_plain(section(kit, *parts))))
                            for batch in batches for row, place, *parts in batch.itertuples(index=False)), fragments)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        kit = _kit(files)
        parts = [_fragment(pickle.loads(data)) for data in group.sort_values("place")["fragment"]]
        return pd.DataFrame({"row": [group["row"].iloc[0]], "place": [group["place"].min() // FAN_IN],
                             "fragment": [pickle.dumps(_plain(reduce(lambda x, y: joined(kit, x, y), parts)))]})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kit = _kit(files)
        yield from _frames((_described(row, whole(kit, _fragment(pickle.loads(data))), with_text)
                            for batch in batches for row, data in zip(batch["row"], batch["fragment"])), result)

    sections = "row long, place long, first string, first_start long, second string, second_start long"
    fragments = "row long, place long, fragment binary"
    id_type = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    done = texts.where(~is_long).mapInArrow(short, f"id {id_type}, {result}")

    long_texts = texts.where(is_long)
    parts = stored(long_texts.select("row", "text").mapInPandas(cut, sections)
                   .repartition("row", "place").mapInPandas(read, fragments), "token_sections")
    last = parts.agg(F.max("place")).first()[0] or 0
    while last:
        parts = parts.groupBy("row", F.expr(f"place div {FAN_IN}")).applyInPandas(join, fragments)
        last //= FAN_IN
    of_long = long_texts.select("row", "id").join(parts.select("row", "fragment").mapInPandas(finish, result), "row")
    return done.unionByName(of_long).withColumnRenamed("id", id_col)


def _plain(fragment: Fragment | None) -> tuple | None:
    """Tuples and arrays only, which executors can unpickle without this package."""
    return fragment and (*fragment[:3], fragment.closed and tuple(fragment.closed), fragment.tail)


def _fragment(plain: tuple | None) -> Fragment | None:
    return plain and Fragment(*plain[:3], plain[3] and Closed(*plain[3]), plain[4])


_KITS: dict[int, Tokenizers] = {}


def _kit(files: tuple[bytes, bytes]) -> Tokenizers:
    """One pair of tokenizers for all groups that a worker joins."""
    key = hash(files)
    if key not in _KITS:
        _KITS.clear()
        _KITS[key] = Tokenizers(*files)
    return _KITS[key]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many rows each pair is linked, and whether no other
    pair of its first id is in more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, documents = np.unique(_unpacked(batch["pairs"]), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "documents": documents})

    counts = (aligned.select("pairs").mapInPandas(count, "pair long, documents long")
              .groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumn("first_id", F.shiftright("pair", ID_BITS)))
    most = counts.groupBy("first_id").agg(F.max("documents").alias("most"))
    return (counts.join(most, "first_id")
            .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def scored(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_best, count_sum): links whose pair is the best of its first id, and the sum
    of the pairs' counts over all links.

    The :data:`FREQUENT_PAIRS` most frequent pairs are looked up where the rows are; the
    rest are joined.
    """
    is_frequent = F.col("documents") >= frequent_from(counts, "documents", FREQUENT_PAIRS)
    known = counts.where(is_frequent).toArrow().sort_by("pair")
    pair, documents, best = (known[c].to_numpy() for c in ("pair", "documents", "best"))
    pair = np.r_[pair, np.iinfo(np.int64).max].astype(np.int64)
    documents, best = np.r_[documents, 0].astype(np.int64), np.r_[best, False].astype(np.int64)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, links = _unpacked(batch["pairs"]), _unpacked(batch["links"])
            row = np.repeat(batch["row"].to_numpy(), batch["pairs"].map(len).to_numpy() // 8)
            place = np.searchsorted(pair, found)
            hit = pair[place] == found
            sums = pd.DataFrame({"row": row[hit], "n_best": (links * best[place])[hit],
                                 "count_sum": (links * documents[place])[hit]}).groupby("row", as_index=False).sum()
            yield sums.assign(pair=None, links=None)
            yield pd.DataFrame({"row": row[~hit], "n_best": None, "count_sum": None,
                                "pair": found[~hit], "links": links[~hit]})

    looked_up = stored(aligned.select("row", "pairs", "links").mapInPandas(
        look_up, "row long, n_best long, count_sum long, pair long, links long"), "looked_up_pairs")
    rare = (looked_up.where("pair is not null").select("row", "pair", "links")
            .join(counts.where(~is_frequent), "pair")
            .select("row", (F.col("links") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("links") * F.col("documents")).alias("count_sum")))
    return (looked_up.where("pair is null").select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """Both files in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE)


def alignment_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: how its two tokenizations fit together, and how usual
    its links are in all documents."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    aligned = stored(align(docs, *tokenizer_paths()), "aligned_tokens")
    counts = stored(pair_counts(aligned), "token_pairs")
    return (aligned.join(scored(aligned, counts), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
