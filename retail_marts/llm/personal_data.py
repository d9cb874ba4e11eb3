"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.
Removing them isn't enough when the words beside them point to the same person: a word
that turns up almost only together with one address reveals it, wherever in the text it
stands. How much a word reveals is measured over the whole corpus, in bits: the pointwise
mutual information between word and value, as a share of the information in the value
itself. Words above a first threshold are generalised, words above a second one removed,
in every text, also where the value isn't.

One text is no evidence: every rare word in it stands with its values only. A word counts if
two different texts hold it together with the value, or if the value itself contains it, like
the name in an address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.llm.common import TEXT_KEY, free_name, slices, stored, text_key

#: Kinds of spans in the order in which they are listed; the last one is for revealing words.
KINDS = ("email", "ip", "card", "phone", "term")
#: Share of a value's information that a word must carry to be generalised, and to be removed.
GENERALISE, REMOVE = 0.7, 0.9
#: What a word reveals is multiplied by n / (n + DOUBT) if n different texts hold it and the value, as few can be
#: chance. Words that are part of the value are certain.
DOUBT = 0.4
#: Texts that must hold a word together with a value.
LEAST_TEXTS = 2
#: Bits of the filter that finds the few words of a text that may be revealing, as a power of two.
FILTER_BITS = 28

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
#: Words that can reveal something: runs of letters and digits. Chinese and Japanese are written without spaces;
#: there each two neighbouring characters are a word.
_WORD = re.compile(r"[^\W_]+")
_UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_PART = re.compile(rf"(?=([{_UNSPACED}]{{2}}))|(?<![{_UNSPACED}])(?=([{_UNSPACED}])(?![{_UNSPACED}]))|([^\W_{_UNSPACED}]+)")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the part before the next @ can begin
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) for each value, by kind and start; positions count characters.

    The leftmost matches of each kind's form are taken; those that fail the kind's test
    are passed over whole."""
    found = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _value_key(text: str, kind: int, start: int, end: int) -> int:
    value = text[start:end].lower() if kind == 0 else _NOT_DIGITS.sub("" if kind > 1 else ".", text[start:end])
    return _key(f"{kind}:{value}")


def _rest(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with blanks for its values; what is left keeps its place."""
    out, at = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        if end > at:
            out += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join(out) + text[at:]


def _words(text: str) -> Iterator[tuple[str, int, int]]:
    """Each word with its place."""
    for match in (_WORD if text.isascii() else _PART).finditer(text):
        group = match.lastindex or 0
        yield match[group], *match.span(group)


def _different_words(text: str) -> set[str]:
    found = set(_WORD.findall(text))
    if text.isascii():
        return found
    return {part for word in found for part in ([word] if word.isascii() else (w for w, _, _ in _words(word)))}


def _long_arrays(columns: list[list[list[int]]]) -> list[pa.Array]:
    return [pa.array(column, pa.list_(pa.int64())) for column in columns]


def _texts_with_values(docs: DataFrame, text_col: str) -> DataFrame:
    """(text, copies, words, values, terms, own_values, own_terms): for each different text with
    values their keys and those of its words. The last two list words that a value contains."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, columns = [], [[], [], [], []]
            for text in part.column(0).to_pylist():
                if not text or not (spans := personal_spans(text)):
                    continue
                terms = {word: _key(word) for word in {w.lower() for w in _different_words(_rest(text, spans))}}
                values = {_value_key(text, *span): text[span[1]:span[2]].lower() for span in spans}
                own = [(value, terms[word]) for value, written in values.items()
                       for word in _different_words(written) if len(word) > 1 and word in terms]
                keys.append(_key(text))
                for column, found in zip(columns, (list(values), list(terms.values()), [v for v, _ in own],
                                                   [t for _, t in own])):
                    column.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *_long_arrays(columns)], names=names)

    names = ["text", "values", "terms", "own_values", "own_terms"]
    arrays = ", ".join(f"`{name}` array<long>" for name in names[1:])
    found = stored(docs.select(text_col).mapInArrow(read, f"text long, {arrays}"), "values_and_words")
    copies = found.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return stored(found.dropDuplicates(["text"]).join(copies, "text").withColumn("words", F.size("terms")),
                  "texts_with_values")


def suspect_terms(docs: DataFrame, text_col: str, documents: int) -> DataFrame:
    """(term, both, with_value, sure) for words that may reveal a value: in how many documents
    both stand, in how many the value, and how far the evidence goes.

    Values that stand in the same texts are one class, and a class's longest text is only asked
    for the words that its other texts hold. A long list of addresses is therefore never
    paired with all words beside it.
    """
    texts = _texts_with_values(docs, text_col)
    held = texts.select("text", "copies", "words", F.explode("values").alias("value"))
    values = held.groupBy("value").agg(
        F.bit_xor(F.xxhash64("text")).alias("class"), F.count(F.lit(1)).alias("texts"),
        F.sum("copies").alias("with_value"), F.max(F.struct("words", "text", "copies")).alias("longest"))
    of_class = ["class", "texts", "with_value", "longest"]
    classes = (held.join(values.where((F.col("texts") >= LEAST_TEXTS) & (F.col("with_value") < documents)), "value")
               .select("text", "copies", *of_class).distinct())
    words = texts.select("text", "copies", F.explode("terms").alias("term"))
    others = (classes.where(F.col("text") != F.col("longest.text")).join(words.drop("copies"), "text")
              .groupBy("term", *of_class).agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("both")))
    in_longest = words.select(F.col("text").alias("_text"), F.col("term").alias("_term"))
    also = F.col("_term").isNotNull().cast("long")
    repeated = (others.join(in_longest, (F.col("longest.text") == F.col("_text")) & (F.col("term") == F.col("_term")), "left")
                .select("term", (F.col("n") + also).alias("n"),
                        (F.col("both") + also * F.col("longest.copies")).alias("both"), "with_value")
                .where(F.col("n") >= LEAST_TEXTS)
                .select("term", "both", "with_value", (F.col("n") / (F.col("n") + DOUBT)).alias("sure")))
    own = (texts.select("copies", F.explode(F.arrays_zip("own_values", "own_terms")).alias("own"))
           .groupBy(F.col("own.own_values").alias("value"), F.col("own.own_terms").alias("term"))
           .agg(F.sum("copies").alias("both")).join(values.where(F.col("with_value") < documents), "value")
           .select("term", "both", "with_value", F.lit(1.0).alias("sure")))
    # Texts with values alone show already which words are too common.
    seen = words.groupBy("term").agg(F.sum("copies").alias("with_term"))
    return (repeated.unionByName(own).distinct().join(seen, "term")
            .where(_reveals(documents) >= GENERALISE).drop("with_term"))


def _reveals(documents: int) -> Column:
    """The share of a value's information that a word carries."""
    total = F.lit(float(documents))
    return (F.log2(F.col("both") * total / F.col("with_value") / F.col("with_term"))
            / F.log2(total / F.col("with_value")) * F.col("sure"))


def _filter(terms: DataFrame) -> np.ndarray:
    """A bit for each remainder of a key; those of ``terms`` are set. Its size is the same for any corpus."""
    bit = F.pmod("term", F.lit(1 << FILTER_BITS))
    parts = (terms.groupBy(F.shiftright(bit, 15).alias("part"))
             .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for part, bits in parts:
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _scan(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` with the values' spans instead of the last column, the text, and the places of
    words that may be among ``terms``; all as lists of numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter(terms))
    names = ["kinds", "starts", "ends", "terms", "term_starts", "term_ends"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = memoryview(shared.value)
        for part in slices(batches):
            known, columns = {}, [[] for _ in names]
            for text in part.column(part.num_columns - 1).to_pylist():
                text = text or ""
                found = personal_spans(text)
                rest = _rest(text, found) if found else text
                words = _different_words(rest)
                for word in words.difference(known):
                    bit = (key := _key(word.lower())) % (1 << FILTER_BITS)
                    known[word] = key if bits[bit >> 3] >> (bit & 7) & 1 else None
                near = [(known[word], start, end) for word, start, end in _words(rest) if known[word] is not None
                        ] if any(known[word] is not None for word in words) else []
                for column, numbers in zip(columns, [*(zip(*found) if found else ((),) * 3),
                                                     *(zip(*near) if near else ((),) * 3)]):
                    column.append(numbers)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *_long_arrays(columns)],
                                             names=[*part.schema.names[:-1], *names])

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema.fields[:-1]]
    return docs.mapInArrow(scan, ", ".join([*kept, *(f"{name} array<long>" for name in names)]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``_text_key`` and ``spans``, an array of (kind,
    start, end, reveals) by kind and start; kinds are numbered as in :data:`KINDS`.

    Values have ``reveals`` 1. NULL and empty texts have no spans. Repeated rows count as
    documents of their own. An empty table gives an empty result; other columns are ignored.
    """
    documents = docs.count()
    suspects = stored(suspect_terms(docs, text_col, documents), "suspect_terms")
    scanned = stored(_scan(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), text_key(text_col)
                                       .alias(TEXT_KEY), F.col(text_col).alias("_text")), suspects), "personal_data")
    near = scanned.select(F.col("row").alias("_row"), F.explode(F.arrays_zip("terms", "term_starts", "term_ends"))
                          .alias("at")).select("_row", F.col("at.terms").alias("term"), F.col("at.term_starts").alias("start"),
                                               F.col("at.term_ends").alias("end"))
    with_term = (scanned.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term")
                 .agg(F.count(F.lit(1)).alias("with_term")))
    revealing = (suspects.join(with_term, "term").groupBy("term").agg(F.max(_reveals(documents)).alias("reveals"))
                 .where(F.col("reveals") >= GENERALISE))

    def span(kind: Column, start: Column, end: Column, reveals: Column) -> Column:
        return F.struct(kind.cast("int").alias("kind"), start.cast("int").alias("start"), end.cast("int").alias("end"),
                        reveals.alias("reveals"))

    added = near.join(revealing, "term").groupBy("_row").agg(F.sort_array(F.collect_list(
        span(F.lit(KINDS.index("term")), F.col("start"), F.col("end"), F.col("reveals")))).alias("_terms"))
    values = F.transform(F.arrays_zip("kinds", "starts", "ends"),
                         lambda x: span(x["kinds"], x["starts"], x["ends"], F.lit(1.0)))
    spans = F.when(F.col("_terms").isNull(), values).otherwise(F.concat(values, "_terms"))
    return scanned.join(added, F.col("row") == F.col("_row"), "left").select(id_col, TEXT_KEY, spans.alias("spans"))


@F.pandas_udf(T.StringType())
def _cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def clean(text: str | None, found) -> str | None:
        if text is None or found is None or not len(found):
            return text
        out, at = [], 0
        for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                kind = KINDS[span["kind"]]
                label = "" if kind == "term" and span["reveals"] >= REMOVE else f"[{kind}]"
                out += [text[at:span["start"]], label]
            at = max(at, span["end"])
        return "".join(out) + text[at:]

    return pd.Series([clean(*pair) for pair in zip(texts, spans)], dtype=object)


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its texts sanitised, other columns unchanged: values and generalised words
    become a label such as ``[email]`` or ``[term]``, words that reveal more are removed."""
    found = stored(find_personal_data(docs, id_col, text_col).where(F.size("spans") > 0)
                   .groupBy(F.col(id_col).alias("_id"), F.col(TEXT_KEY).alias("_key"))
                   .agg(F.first("spans").alias("_spans")), "spans")
    key = free_name(docs, "_key_of_text")
    keyed = docs.withColumn(key, text_key(text_col))
    joined = keyed.join(found, keyed[id_col].eqNullSafe(found["_id"]) & (keyed[key] == found["_key"]), "left")
    return joined.select(*(_cleaned(keyed[c], found["_spans"]).alias(c) if c == text_col else keyed[c]
                           for c in docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: how many values of each kind its text has, a digest of
    their places, and all spans, revealing words included."""
    found = find_personal_data(spark.read.parquet(f"{location}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    values = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return found.select("doc_id", *map(count, range(4)), F.sha2(_listed(values), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
