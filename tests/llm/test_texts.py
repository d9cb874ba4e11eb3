"""Operators that read texts one by one: against plain Python, round trips and held-out examples.

All names, addresses, numbers and insults here are made up for the tests.
"""

import base64
import os
import random
import re
import time

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from retail_marts.llm import bpe, licences, pages, personal_data, quality, toxicity
from retail_marts.llm.learning import labelled_sample

SCHEMA = "doc_id long, text string, spans string, row int, label string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0, None) for i, t in enumerate(texts)], SCHEMA)


def plain_spans(text):
    def luhn(digits):
        doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9)
                          for i, d in enumerate(reversed(digits)))
        return sum(map(int, doubled)) % 10 == 0

    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [(kind, *m.span()) for kind, (form, holds) in enumerate(forms)
            for m in re.finditer(form, text) if holds(m[0])]


def test_personal_data_matches_plain_patterns_and_revealing_words_go(spark):
    rng = random.Random(4)
    texts = [None, "", "é 😀 ann@example.org, 10.0.0.256 10.0.0.255.1.2.3.4", "4111 1111 1111 1111 +49 (30) 123-4567",
             "a@b@c.de a@@b.c x@y. +1 2", "w " * 50_000 + "ann@example.org"]
    texts += ["".join(rng.choice("a@.1+4- 0") for _ in range(60)) for _ in range(300)]
    texts += [f"ask captain zanzibar at zed@example.org about case {'mno'[i % 3]}" for i in range(9)]
    texts += ["captain of another ship, ask about it"] * 60
    docs = table(spark, texts)
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.kind < 4] == plain_spans(text or "")
    cleaned = personal_data.without_personal_data(docs)
    assert cleaned.columns == docs.columns
    clean = {r.doc_id: r.text for r in cleaned.collect()}
    assert clean[0] is None and clean[1] == "" and "example.org" not in "".join(filter(None, clean.values()))
    revealing = clean[306]
    assert "zanzibar" not in revealing and "captain" in revealing and "[email]" in revealing
    assert clean[len(texts) - 1] == texts[-1]


def test_one_text_is_no_evidence_but_a_name_in_an_address_is(spark):
    rng = random.Random(5)
    once = " ".join("".join(rng.choice("bcdfgaeiou") for _ in range(7)) for _ in range(60))
    texts = [f"{once} write to quentin.okoro@example.org or ask Okoro", f"{once} write to quentin.okoro@example.org or ask Okoro",
             "Dear Wilhelmina, reach me at wm@example.net soon", "Wilhelmina is away; mail wm@example.net then",
             "we saw Wilhelmina there", "reach me soon, ask there or write"] + ["we ask and write or reach them"] * 50
    marked = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == 4}
              for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert marked[0] == marked[1] == {"Okoro"}
    assert marked[2] == marked[3] == marked[4] == {"Wilhelmina"}
    assert not marked[5] and not marked[6]


def test_a_list_of_addresses_is_not_paired_with_every_word(spark):
    words = " ".join(f"w{i}x" for i in range(3000))
    pages = [f"{words} {' '.join(f'u{i}@example.org' for i in range(2000))} page {n}" for n in range(3)]
    docs = table(spark, pages + [f"letter {i} to u{i}@example.org" for i in range(50)] + ["page"] * 60)
    suspects = personal_data.suspect_terms(docs, "text", docs.count())
    assert suspects.count() < 10_000
    assert personal_data.find_personal_data(docs).count() == docs.count()


def test_revealing_words_go_from_whole_texts_and_from_texts_without_the_value(spark):
    letter = "Dear Zanzibar, " + "it is a calm day and all is well. " * 20 + "Write to zed@example.org"
    # Five letters, not five copies of one: every word of a copied text stands with its values only.
    texts = [f"{letter} {when}" for when in ("today", "soon", "now", "at noon", "again")]
    texts += ["it is a calm day, said Zanzibar; all is well. Write to me, dear"]
    texts += ["it is a calm day and all is well. Write to me, dear"] * 60
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(table(spark, texts)).collect()}
    assert not [text for text in clean.values() if "Zanzibar" in text]
    assert "calm day" in clean[0] and "calm day" in clean[5] and clean[6] == texts[6]


def test_short_words_numbers_and_rare_values_are_looked_at(spark):
    texts = ["ask Kim or A1234 at kim@example.org", "ask A1234, that is Kim, at kim@example.org", "ask 王伟 at wei@example.org",
             "we ask 李娜的同事, or Bo at bo@example.org"] + ["we ask that or is at 同事"] * 90 + ["Kim is at A1234"]
    texts += ["王伟 is at wei@example.org", "is that 李娜 at bo@example.org"]  # a second text for what no address contains
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(table(spark, texts)).collect()}
    left = " ".join(clean.values())
    assert not [word for word in ("Kim", "A1234", "王伟", "李娜", "Bo", "@") if word in left]
    assert clean[2] == "ask [term] at [email]" and clean[4] == texts[4]


def test_licences_by_phrase_and_with_changed_words(spark):
    texts = [None, "", "mit", "Under the MIT License. under the mit\nlicense", "CC-BY-NC cc by nc",
             "you may not use this old file except in compliance with the license",
             "you may use the file and the license", "w " * 30_000 + "Apache License, Version 2.0"]
    docs = table(spark, texts)
    rows, spans = licences.scan_licences(docs)
    ids = {r.row: r.id for r in rows.collect()}
    assert sorted(ids.values()) == list(range(len(texts)))
    found = [(ids[s.row], s.label, s.phrase, s.first_word) for s in spans.collect()]
    assert sorted(f for f in found if f[2]) == [(3, "mit", True, 0), (3, "mit", True, 4), (4, "cc-by-nc", True, 0),
                                                (4, "cc-by-nc", True, 3), (7, "apache-2", True, 30_000)]
    assert (5, "apache-2", False, 0) in found and not [f for f in found if f[0] in (0, 1, 2, 6)]


def test_a_short_notice_on_repeated_lines_is_found_each_time(spark):
    _, spans = licences.scan_licences(table(spark, ["All rights reserved.\n" * 3]))
    assert sorted((s.label, s.first_word) for s in spans.collect()) == [("all-rights-reserved", n) for n in (0, 3, 6)]


def test_page_text_keeps_the_article_only(spark):
    body = ["First, a long paragraph &amp; more, with commas, that goes on for a while to earn its points.",
            "Second one,\n  also long enough, with <b>bold</b> words and a <a href='x'>link</a>, told at length."]
    page = (f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'><p>We use cookies, many, many, many cookies.</p></div>"
            f"<div id=story><p>{body[0]}<p>{body[1]}</div><script>var a = '<p>no</p>';</script>"
            f"<div class=comments><p>Great article, thanks, really, thanks!</p></div><footer>Imprint</footer></body></html>")
    docs = spark.createDataFrame([(0, page, 1), (1, None, 1), (2, "", 1), (3, "<div><p>unclosed", 1),
                                  (4, "<div>" * 3000 + "deep, text", 1)], "page_id long, html string, text int")
    got = {r.page_id: r.text for r in pages.page_texts(docs).collect()}
    assert got[0] == ("First, a long paragraph & more, with commas, that goes on for a while to earn its points.\n"
                      "Second one, also long enough, with bold words and a link, told at length.")
    assert (got[1], got[2], got[3], got[4]) == ("", "", "unclosed", "deep, text")


@pytest.mark.parametrize("wrapper", ["class='content has-sidebar'", "id=page class=with-header", "class=header-wrap"])
def test_page_text_keeps_an_article_in_a_marked_element(wrapper):
    told = "A long paragraph, with commas, that goes on for a while to earn its points."
    page = f"<div {wrapper}><article><p>{told}<p>{told}</article><div class=sidebar><p>More, to read</div></div>"
    assert pages.main_text(page) == f"{told}\n{told}"


TOLD = "A long paragraph, with commas, that goes on for a while to earn its points."


@pytest.mark.parametrize("body, text", [
    (f"<section><p>{TOLD}<p>{TOLD}</section><section>Short.</section>", f"{TOLD}\n{TOLD}\nShort."),
    (f"<article><p>{TOLD}<p class='share-price'>It fell, then rose.</article>", f"{TOLD}\nIt fell, then rose."),
    ("<ul><li><a href=1>One page</a><li><a href=2>Another page</a></ul>", ""),
    (f"<div><p class=x\">{TOLD}<p title='a > b'>{TOLD}</div>", f"{TOLD}\n{TOLD}"),
    (f"<div><p>{TOLD}</div><div class=responses><p>I agree, fully, with all.</div>", TOLD),
    (f"<div><p>{TOLD}</div><div id='reader-opinions'><p>I agree, fully, with all.</div>", TOLD),
    (f"<div><p>{TOLD}</div><!-- <p>left open", TOLD),
])
def test_page_text_drops_nothing_but_what_surrounds_the_article(body, text):
    assert pages.main_text(f"<html><body>{body}</body></html>".replace("</body></html>", "" if "<!--" in body else
                                                                       "</body></html>")) == text


@pytest.mark.parametrize("part", ["<div>", "<a ", "<b>", "<p>x</i>", "<div class=ad>x</div>", "<a href=\"", "<!", "<td><li>x", "&amp;,"])
def test_long_pages_of_any_shape_are_read_in_time(part):
    started = time.process_time()
    pages.main_text(part * (500_000 // len(part)))
    assert time.process_time() - started < 10


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of rank files")
def test_tokens_equal_the_library_on_whole_texts_and_decode_to_the_same_bytes(spark):
    with open(bpe.rank_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = [None, "", " ", "<|endoftext|>", "naïve 😀  \n\n x's", "a" * 70_000]
    texts += ["".join(rng.choice(["word", " ", "\n", "  ", "é", "12", "'s", "!", " ", "\x1c"]) for _ in range(60_000))]
    for row in bpe.encode_documents(table(spark, texts), bpe.rank_path()).collect():
        text = texts[row.doc_id] or ""
        ids = whole.encode_ordinary(text)
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids) and row.n_tokens == len(ids)
        assert bytes(row.decoded) == text.encode()


def examples(rng, n, special):
    """(text, label): label 1 for texts that also use ``special`` words among words of their own."""
    def word(label):
        if label and rng.random() < 0.1:
            return rng.choice(special)
        return "".join(rng.choice("aeioustrnlm") for _ in range(rng.randrange(2, 13)))

    return pd.DataFrame([(" ".join(word(i % 2) for _ in range(80)), i % 2) for i in range(n)],
                        columns=["text", "label"])


def test_classifiers_on_examples_they_have_not_seen(spark):
    rng = random.Random(8)
    special = ["grobblewit", "snarkfang", "vexlump"]
    seen, unseen = examples(rng, 300, special), examples(rng, 200, special)
    for module in (quality, toxicity):
        model = module.fit(seen, 0.5)
        predicted = model.score(list(unseen["text"])) >= module.THRESHOLD
        assert (predicted == (unseen["label"] == 1)).mean() >= 0.9
        scores = model.score([None, "", "x" * 200_000])
        assert ((scores >= 0) & (scores <= 1)).all()
    misspelled, quoted = model.score(["you grobblewyt " * 5, 'the note had "grobblewit" in it'])
    assert misspelled >= toxicity.THRESHOLD and quoted < misspelled
    kept = toxicity.without_toxic(table(spark, [None, "", "a calm text", "grobblewit " * 9]), model)
    assert kept.columns == ["doc_id", "text", "spans", "row", "label"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_a_clean_word_near_an_entry_leaves_its_misspellings_open():
    sample = examples(random.Random(8), 300, ["grobblewit", "snarkfang", "vexlump"])
    sample.loc[sample["label"] == 0, "text"] += " grobblewig"
    model = toxicity.fit(sample, 0.5)
    misspelled, clean = model.score(["you grobblewyt " * 5, "a grobblewig " * 5])
    assert misspelled >= toxicity.THRESHOLD and clean == 0


def test_labels_that_say_nothing_are_not_learned(spark):
    docs = table(spark, ["a", "b", None, "d", "e"])
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 1), (2, 1), (3, None), (None, 1), (4, 0)],
                                   "doc_id long, toxic int")
    sample, share = labelled_sample(docs, labels, "toxic", F.lit(True), {0: 9, 1: 9})
    assert sorted(zip(sample["text"], sample["label"])) == [("a", 1), ("e", 0)] and 0 < share < 1
    for module in (quality, toxicity):
        model = module.fit(sample.iloc[:0], 0.5)
        assert len(model.score(["a", None])) == 2
