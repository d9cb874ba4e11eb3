"""Source mixing: targets against step-by-step sharing, and the mix against its targets."""

import random
from collections import defaultdict

from retail_marts.llm import mixing

SCHEMA = "doc_id long, text string, source string, uses string, range int"


def shared_step_by_step(sizes, weights=(3, 1, 2)):
    """Targets as the rule states them: share by weight, cap at twice the size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "a", "b", "c", "é", None, "z"]),
             "x", 0) for i in range(3000)]
    rows += [(9001, None, "b", None, 0), (9002, "", None, None, 0), (9003, "a\x0bb c\td", "only", None, 0),
             (None, "one two", "a", None, 0), (9004, "twice here", "b", "x", 0), (9004, "twice here", "b", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.uses
    assert {r["size"] for r in got if r.doc_id == 9003} == {3}
    wanted = shared_step_by_step(sizes)
    for r in got:
        assert abs(r.target - wanted[r.source]) < 1e-6 * max(1, r.target)
        assert r.source_size == sizes[r.source] and 0 <= r.uses <= 2
    assert all(abs(taken[s] - wanted[s]) <= 60 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.uses for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
