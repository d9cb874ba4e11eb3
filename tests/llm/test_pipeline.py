"""The whole pipeline on a small made-up table with NULLs, copies, near copies and insults."""

import hashlib
import random

import corpus_pipeline


def test_all_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(2, 8))) for _ in range(3000)]

    def prose(n=120):
        return " ".join(rng.choice(words) for _ in range(n))

    texts = {i: prose() for i in range(200)}
    texts |= {i: f"{prose(40)} you worthless idiot {prose(20)} stupid idiot" for i in range(200, 300)}
    texts |= {300: texts[5], 301: texts[5].upper(), 302: texts[6] + " end", 303: None, 304: "", 305: "naïve 😀 café"}
    rows = [(i, text, "en", f"src{i % 3}" if i % 7 else None, len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in range(260)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in out}
    assert len(kept & set(range(200, 300))) < 10  # insults go, also those without a label
    assert 5 not in kept and 300 not in kept  # of equal texts the largest id stays
    assert len(kept & {6, 302}) <= 1  # and of near copies one
    assert len(kept & set(range(200))) > 150
    for r in out:
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert len(r.token_ids) == 4 * r.n_tokens
