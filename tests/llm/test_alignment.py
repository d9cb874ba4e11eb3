"""Token alignment: against a plain walk over both token lists, and in sections of any size."""

import hashlib
import os
import random
from collections import Counter

import pytest

from retail_marts.llm import alignment

TEXTS = [None, "", "a", "Hello, world! It's <|endoftext|> here.", "<s> tab\tand\r\nline", "日本語のテキスト、長い文。" * 9,
         "▁ is another character", "one two  three   " * 20, "é😀 naïve cafés don't" * 7, "x" * 300, " leading", "áb"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = alignment.tokenizer_paths()
    byte_level = Tokenizer.from_file(first)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=second)


def plain(tokenizers, text):
    """(groups as lists of ids, linked pairs with repeats) by the two libraries' own calls."""
    if not text:
        return [], []
    first, second = tokenizers
    encoded = first.encode(" " + text, add_special_tokens=False)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
         for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
    if any(b"".join(token for _, token in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    groups, links, x, y, a_end, b_end = [([], [])], [], 0, 0, len(a[0][1]), len(b[0][1])
    groups[-1][0].append(a[0][0])
    groups[-1][1].append(b[0][0])
    while True:
        links.append((a[x][0], b[y][0]))
        move_a, move_b = a_end <= b_end, b_end <= a_end
        x, y = x + move_a, y + move_b
        if x == len(a) or y == len(b):
            return groups, links
        if move_a and move_b:
            groups.append(([], []))
        if move_a:
            groups[-1][0].append(a[x][0])
            a_end += len(a[x][1])
        if move_b:
            groups[-1][1].append(b[y][0])
            b_end += len(b[y][1])


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


@pytest.mark.parametrize("section_chars", [7, 40, 50_000])
def test_groups_equal_a_plain_walk_whatever_the_sections(spark, tokenizers, section_chars):
    rng = random.Random(section_chars)
    texts = TEXTS + ["".join(rng.choice("ab, .é日\n'") for _ in range(rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string, row int")
    got = alignment.align(docs, *alignment.tokenizer_paths(), with_text=True, section_chars=section_chars).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        groups, links = plain(tokenizers, texts[r.doc_id])
        assert r.groups == written(groups), texts[r.doc_id]
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))


@pytest.mark.parametrize("frequent", [1, 3, 500_000])
def test_report_counts_documents_for_each_pair(spark, tokenizers, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    texts = TEXTS + ["Hello, world!", "Hello, world!", "Hello there, world"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    plainly = [plain(tokenizers, text) for text in texts]
    counts = Counter(pair for _, links in plainly for pair in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    for r in alignment.alignment_report(spark, str(tmp_path)).collect():
        groups, links = plainly[r.doc_id]
        assert r.count_sum == sum(counts[pair] for pair in links)
        assert r.n_best == sum(counts[pair] == most[pair[0]] for pair in links)
        assert r.groups_sha256 == (hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")


def test_joining_sections_is_associative(tokenizers):
    with open(alignment.tokenizer_paths()[0], "rb") as first, open(alignment.tokenizer_paths()[1], "rb") as second:
        kit = alignment.Tokenizers(first.read(), second.read())
    text, a, b, parts = " 日本語のテキスト、長い文。ok then, it's" * 5, 0, 0, []
    for a_end, b_end in kit.cuts(text, 5):
        parts.append(alignment.section(kit, text[a:a_end], len(text[:a].encode()), text[b:b_end], len(text[:b].encode())))
        a, b = a_end, b_end
    assert len(parts) > 8

    def tree(low, high, rng):
        if high - low == 1:
            return parts[low]
        middle = rng.randrange(low + 1, high)
        return alignment.joined(kit, tree(low, middle, rng), tree(middle, high, rng))

    found = {alignment.whole(kit, tree(0, len(parts), random.Random(i)))[2].text for i in range(20)}
    assert len(found) == 1


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, *alignment.tokenizer_paths()).count() == 0
