"""Quality rules: documents that are too short, repeat themselves, or read unlike their language.

How a text reads is measured by its perplexity under an n-gram model of the whole corpus.
Each language has a band around its middle text. Text above it is noise, text below it
is monotonous.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import ngrams
from retail_marts.llm.common import slices, stored, with_results

LEAST_WORDS = 50
#: Most words in windows that occur again, in percent of all words.
MOST_REPEATED = 50
#: Half the width of a language's band, in standard deviations estimated from its quartiles.
BAND = 5.0
#: Least standard deviation, in natural logarithms for each character.
LEAST_SPREAD = 0.02
#: Languages with fewer texts have no band.
LEAST_TEXTS = 50

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text: str | None) -> tuple[int, ...]:
    """:data:`MEASURES` of a text; NULL has no words. Words are what ASCII white space separates."""
    data = (text or "").encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    times, again = Counter(windows), bytearray(len(words))
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                again[i:i + 3] = b"\1\1\1"
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), sum(len(word.decode()) for word in words) if not data.isascii() else sum(map(len, words)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), sum(again))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: its id, :data:`MEASURES`, ``base_failed``, ``log_perplexity`` and ``kept``.

    ``base_failed`` marks texts with too few words or too many repeated ones. Other texts are
    kept if their perplexity lies within their language's band; NULL is a language too.
    Equal texts count once for the band. Repeated rows are judged each; an empty table gives an
    empty result; other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield with_results(part.select(["row", "id", "lang"]), map(measures, part["text"].to_pylist()),
                               MEASURES, [pa.int64()] * len(MEASURES))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    measured = texts.mapInArrow(measure, f"row long, id {id_type}, lang string, "
                                 + ", ".join(f"{name} long" for name in MEASURES))
    measured = measured.withColumn("base_failed", F.expr(
        f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words"))
    model = ngrams.kneser_ney(ngrams.count_ngrams(texts))
    judged = stored(measured.join(ngrams.perplexity(texts, model, "row"), "row", "left"), "text_measures")

    bands = (judged.where("not base_failed").select("lang", "log_perplexity").distinct().groupBy("lang")
             .agg(F.count(F.lit(1)).alias("texts"),
                  F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"))
             .where(F.col("texts") >= LEAST_TEXTS)
             .select(F.col("lang").alias("of_lang"), F.col("q")[1].alias("middle"),
                     (BAND * F.greatest(F.lit(LEAST_SPREAD), (F.col("q")[2] - F.col("q")[0]) / 1.349)).alias("reach")))
    within = F.coalesce(F.abs(F.col("log_perplexity") - F.col("middle")) <= F.col("reach"), F.lit(True))
    return (judged.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .select(F.col("id").alias(id_col), *MEASURES, "base_failed", (~F.col("base_failed") & within).alias("kept"),
                    "log_perplexity"))


def rules_report(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    return apply_rules(spark.read.parquet(f"{location}/documents.parquet"))
