"""From raw documents to training tokens: toxic texts go, copies and near copies are
reduced to one, sources are mixed to their target weights, and the mix is encoded.

``STAGES`` names the steps in order. Each takes (spark, docs, location) and returns a
DataFrame, which is stored before the next one reads it; all but the last return the columns of
``documents``. ``location`` is the folder of the tables; the first stage reads ``labels`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import bpe, exact_dedup, mixing, simhash, toxicity
from retail_marts.llm.common import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that aren't predicted toxic. What is toxic is learned from ``labels``."""
    labels = spark.read.parquet(f"{location}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.learned_from(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group with equal texts, the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents that the mix uses, each as often as it does."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to."""
    return bpe.encode_documents(docs, bpe.rank_path()).select(
        "doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("source mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared folder before the next."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "_"))
    return docs
