"""Lexical search against a plain ranking of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from retail_marts.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, best):
    bags = [(i, Counter(plain_terms(text))) for i, text in docs if plain_terms(text)]
    n_docs, length = len(bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(plain_terms(text)) if t in bag)
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("best, block", [(50, 1000), (3, 2)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, best, block):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    rng = random.Random(best)
    words = ["Ä", "é1", "the", "The", "of", "x-y", "naïve", "日本", "a_b", "ÀB", "q\x00z", "w"] + [f"t{i}" for i in range(30)]
    text = lambda most: " ".join(rng.choice(words) for _ in range(rng.randint(0, most)))
    docs = [(i, text(30)) for i in range(200)] + [(i, "the of t1") for i in range(900, 800, -1)]
    docs += [(500, None), (501, ""), (None, "t1 t2"), (502, "t3 t4 " * 20_000), (900, "the of t1")]
    items = [(f"q{i}", text(12)) for i in range(5)] + [("copies", "t1"), ("none", None), (None, "t3"), ("copies", "t2")]
    rng.shuffle(docs)
    found = search.search(
        spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, rank int, score string"),
        spark.createDataFrame(items, "item_id string, text string"), best=best)
    key = lambda row: (str(row[0]), *row[1:])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_ranking(docs, items, best), key=key)


def test_no_documents_or_no_items_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
