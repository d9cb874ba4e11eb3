"""Exact and near duplicates against brute force over small tables."""

import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import Row

from retail_marts.llm import exact_dedup, simhash
from retail_marts.llm.components import connected_components

SCHEMA = "doc_id long, text string, _length int, count string"


def smallest_reachable(n, linked):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_equal_texts_keep_the_largest_id(spark):
    texts = ["Same text", "sAME TEXT", "same text ", "", None, "É", "é", "x" * 300 + "a", "x" * 300 + "b",
             "x" * 300 + "A", "same text"]
    docs = spark.createDataFrame([(i, t, i, "c") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, digest_all=True).collect()}
    folded = [(t or "").encode().lower() for t in texts]
    for i, text in enumerate(folded):
        group = [j for j, other in enumerate(folded) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256(text).hexdigest()
    without = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert all(without[i][:4] == got[i][:4] for i in got)
    assert without[2].text_sha256 is None  # no other row shares its length and beginning


def test_repeated_rows_and_missing_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a b", 0, "c"), (1, "a b", 0, "c"), (None, "a b", 0, "c"), (None, "z", 0, "c"),
                                  (None, "z", 0, "c"), (2, None, 0, None)], SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [
        (1, "a b", 0, "c"), (2, None, 0, None), (None, "z", 0, "c")]
    near = simhash.drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in near.where("doc_id is not null").collect()) == [(1, "a b"), (2, None)]
    assert near.count() == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.drop_exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["wort", "été", "one", "two", "three", "four", "five", "six", "seven", "AB"]
    texts = [None, "", " \t\n", "one", "a\x0bb\x0cc d", "a b c"]
    for _ in range(25):
        base = [rng.choice(words) + str(rng.randrange(60)) for _ in range(rng.randrange(3, 200))]
        for _ in range(rng.randrange(1, 8)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    wanted = smallest_reachable(len(texts), links)
    assert [got[i].bits % 2 ** 64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == wanted
    assert sum(r.kept for r in got.values()) == len(set(wanted))


def test_split_cells_lose_no_link(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 63, 6)
    bits = {int(b) ^ sum(1 << int(i) for i in rng.integers(0, 63, rng.integers(0, 7))) for b in base for _ in range(60)}
    bits = sorted(bits)
    table = spark.createDataFrame([Row(bits=b) for b in bits], "bits long")
    links = simhash.fingerprint_links(table, part_rows=16).distinct()
    got = {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    wanted = smallest_reachable(len(bits), pairs)
    assert [got.get(b, b) for b in bits] == [bits[w] for w in wanted]


def test_components_of_long_chains_and_stars(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    pairs = list(zip(order, order[1:])) + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in order) and all(got[i] == 1000 for i in range(1000, 1100))
    assert got[5000] == 5000
