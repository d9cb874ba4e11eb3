"""Quality rules and their n-gram model, against plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from retail_marts.llm import ngrams, rules


def plain_model(texts):
    """{ngram: probability} by the textbook recursion, from the longest n-gram down."""
    order = ngrams.ORDER
    counts = {order: Counter()}
    for part in {part for text in texts for part in ngrams.sentences(text)}:
        padded = "\n" * (order - 1) + part
        counts[order].update(padded[i:i + order] for i in range(len(part)))
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def discounts(n):
        seen = Counter(counts[n].values())
        share = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] else 0
        return [0] + [min(max(k - (k + 1) * share * seen[k + 1] / seen[k] if seen[k] else 0, 0), k) for k in (1, 2, 3)]

    found = {0: {"": 1 / max(len(counts[1]), 1)}}
    for n in range(1, order + 1):
        off, total, freed = discounts(n), Counter(), defaultdict(float)
        for ngram, count in counts[n].items():
            total[ngram[:-1]] += count
            freed[ngram[:-1]] += off[min(count, 3)]
        found[n] = {ngram: (count - off[min(count, 3)] + freed[ngram[:-1]] * found[n - 1][ngram[1:]]) / total[ngram[:-1]]
                    for ngram, count in counts[n].items()}
    return found[order]


@pytest.mark.parametrize("frequent", [0, 40, 1_000_000])
def test_perplexity_equals_the_textbook_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngrams, "FREQUENT_NGRAMS", frequent)
    rng = random.Random(3)
    texts = [None, "", " \n ", "é😀. Ok!", "same text. Twice", "same text. Twice"]
    texts += [" ".join(rng.choice(["ab", "ba.", "cab", "ça\n", "d"]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    model = ngrams.kneser_ney(ngrams.count_ngrams(docs))
    plain = plain_model(texts)
    assert {r.ngram: pytest.approx(r.probability) for r in model.collect()} == plain
    got = {r.row: r.log_perplexity for r in ngrams.perplexity(docs, model, "row").collect()}
    for i, text in enumerate(texts):
        padded = ["\n" * (ngrams.ORDER - 1) + part for part in ngrams.sentences(text)]
        costs = [-math.log(plain[part[i:i + ngrams.ORDER]]) for part in padded for i in range(len(part) - ngrams.ORDER + 1)]
        assert (i in got) == bool(costs)
        if costs:
            assert got[i] == pytest.approx(sum(costs) / len(costs), rel=1e-5)


def plain_measures(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(again))


def test_measures_equal_plain_counting():
    rng = random.Random(1)
    texts = [None, "", " ", "  x", "a\x1cb\x85c", "# é😀 |\n\n# é😀 |\r\n# é😀 |", "a a a a a"]
    texts += ["".join(rng.choice("ab  \n*é\t") for _ in range(rng.randint(0, 80))) for _ in range(300)]
    for text in texts:
        assert rules.measures(text) == plain_measures(text), repr(text)


def test_noise_goes_and_ordinary_text_stays(spark):
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 5)))
    common = [word("etaoin") for _ in range(300)]
    prose = lambda: " ".join(rng.choice(common) for _ in range(80)) + "."
    docs = [(i, prose(), "en", "x") for i in range(300)]
    docs += [(1000, " ".join(word("qxzvkj%!79") for _ in range(80)), "en", None), (1001, "short", "en", None),
             (1002, "one two three " * 40, "en", None), (1003, None, None, None), (1004, prose(), None, None)]
    docs += [(2000 + i, docs[0][1], "en", "copy") for i in range(150)]
    schema = "doc_id long, text string, lang string, kept string"
    kept = {r.doc_id: r.kept for r in rules.apply_rules(spark.createDataFrame(docs, schema)).collect()}
    assert len(kept) == len(docs)
    assert {i for i, stays in kept.items() if not stays} == {1000, 1001, 1002, 1003}
    assert rules.apply_rules(spark.createDataFrame([], schema)).count() == 0
