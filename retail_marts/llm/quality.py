"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad examples. A text that
is like the good ones is shorter when compressed with their dictionary. The difference
between the two sizes, relative to their sum, and how far the text can be compressed at
all are turned into a probability that was fitted on examples the dictionaries haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.learning import Logistic, fold, labelled_sample, scorer

#: Most labelled documents of each kind to learn from.
EXAMPLES = 1500
DICTIONARY_BYTES = 65_536
#: Texts are compressed in sections of this size, so that the dictionary counts throughout.
SECTION_BYTES = 4096
LEVEL = 3
#: A score from here on predicts label 1.
THRESHOLD = 0.3


def _sections(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + SECTION_BYTES] for i in range(0, len(data), SECTION_BYTES)] or [b""]


def _dictionary(texts: list[str]) -> bytes:
    sections = [section for text in texts for section in _sections(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sections, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they serve as they are
        return b"".join(sections)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, level=LEVEL, write_content_size=False, write_dict_id=False)


def _measures(texts, good: bytes, bad: bytes) -> np.ndarray:
    """For each text the size difference and the logarithm of its compressed share, with its square."""
    as_good, as_bad, rows = _compressor(good), _compressor(bad), []
    for text in texts:
        sections = _sections(text or "")
        g = sum(len(as_good.compress(s)) for s in sections)
        b = sum(len(as_bad.compress(s)) for s in sections)
        share = np.log((g + b) / (2 * sum(map(len, sections)) + 64))
        rows.append(((b - g) / (b + g), share, share * share))
    return np.array(rows).reshape(-1, 3)


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs; about twice :data:`DICTIONARY_BYTES`, whatever the corpus."""

    good: bytes
    bad: bytes
    chance: Logistic

    def score(self, texts) -> np.ndarray:
        """The probability that each text is good."""
        if not self.good or not self.bad:
            return self.chance.probability(np.zeros((len(texts), 3)))
        return self.chance.probability(_measures(texts, self.good, self.bad))


def fit(sample: pd.DataFrame, share_good: float) -> QualityModel:
    """Every other example goes into the dictionaries, the rest fit the probability. Without
    examples of both kinds every text gets the share of good ones."""
    bad, good = (list(sample["text"][sample["label"] == value]) for value in (0, 1))
    if min(len(bad), len(good)) < 2:
        return QualityModel(b"", b"", Logistic.constant(share_good, 3))
    as_good, as_bad = _dictionary(good[::2]), _dictionary(bad[::2])
    measured = _measures(bad[1::2] + good[1::2], as_good, as_bad)
    is_good = np.repeat([0.0, 1.0], [len(bad[1::2]), len(good[1::2])])
    return QualityModel(as_good, as_bad, Logistic.fit(measured, is_good, share_good))


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: the probability that it is good text, and the prediction.
    ``held_out`` marks the fold whose labels aren't learned from."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    model = fit(*labelled_sample(docs, labels, "quality", fold("doc_id", 5) != 0, {0: EXAMPLES, 1: EXAMPLES}))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
