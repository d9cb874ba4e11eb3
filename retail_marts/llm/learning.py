"""What the classifiers share: labelled examples, and probabilities fitted on them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest text taken as an example, in characters; with the number of rows it bounds the sample's size.
EXAMPLE_CHARS = 100_000


def fold(id_col: str, folds: int) -> Column:
    """The remainder of the CRC-32 of the id, written as text, by ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, may_learn: Column, rows: dict[int, int],
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[pd.DataFrame, float]:
    """(text, label) of up to ``rows[value]`` documents for each label value, and the share of label 1.

    Only labels for which ``may_learn`` holds are read. The sample is the same in every run.
    Labels that are NULL, contradict each other or have no text don't count; of documents that
    share an id the first text in order is taken."""
    known = (labels.where(F.col(id_col).isNotNull() & may_learn).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other"))
    counts = dict(known.groupBy("label").count().collect())
    chosen = None
    for value, most in rows.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.length("text").between(1, EXAMPLE_CHARS))
    sample = (texts.join(F.broadcast(chosen), "id")  # no more rows than asked for
              .groupBy("id", "label").agg(F.min("text").alias("text")).toPandas().sort_values("id"))
    total = sum(counts.get(value, 0) for value in rows)
    return sample[["text", "label"]], counts.get(1, 0) / total if total else 0.5


@dataclass(frozen=True)
class Logistic:
    """A probability for label 1 from a few measures of a text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def constant(cls, share: float, measures: int) -> Logistic:
        """``share`` whatever the measures are."""
        share = min(max(share, 0.001), 0.999)
        return cls(np.zeros(measures), np.ones(measures), np.r_[np.log(share / (1 - share)), np.zeros(measures)])

    @classmethod
    def fit(cls, measured: np.ndarray, is_one: np.ndarray, share: float) -> Logistic:
        """Logistic regression by Newton's method. Examples are weighted so that label 1 has
        ``share`` of them, as among all labels."""
        share = min(max(share, 0.001), 0.999)
        centre, spread = measured.mean(axis=0), measured.std(axis=0) + 1e-9
        inputs = np.column_stack([np.ones(len(measured)), (measured - centre) / spread])
        weight = np.where(is_one == 1, share / is_one.mean(), (1 - share) / (1 - is_one.mean()))
        weights, ridge = np.zeros(inputs.shape[1]), 0.1 * np.eye(inputs.shape[1])
        ridge[0, 0] = 1e-6
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (weight * (is_one - p)) - ridge @ weights
            step = np.linalg.solve((inputs * (weight * p * (1 - p))[:, None]).T @ inputs + ridge, slope)
            weights = weights + step / max(1, abs(step).max())
        return cls(centre, spread, weights)

    def probability(self, measured: np.ndarray) -> np.ndarray:
        score = self.weights[0] + (measured - self.centre) / self.spread @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def scorer(model):
    """A column function: text to ``model.score``; NULL is scored like an empty text."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(list(batch)), dtype=float)

    return score
