"""Licence notices in texts, found by diagonal voting.

The words of every text are read three at a time. Each run of three is hashed and joined
to the places where known notices have the same run. A match votes for a diagonal: the
word of the text at which the notice would begin. All votes of an unbroken copy fall on
one diagonal; a word left out or put in moves the rest to a neighbouring one, so
neighbouring diagonals are merged. A merged span counts as the notice when it covers most
of the notice's words and isn't much longer than it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import stored

#: Words in a run.
RUN = 3
#: Furthest apart that diagonals of one span are, in words; less for notices that short, whose copies can be as near.
NEAR = 3
#: Share of a notice's words that a span must cover, and most words it may have for each of the notice's.
COVERED, LONGEST = 0.8, 1.5

#: Phrases that name a licence wherever they stand word for word: phrase, label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Notices that are recognised with small changes: notice, label.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software"
     " and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("you may not use this file except in compliance with the license", "apache-2"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("free software you can redistribute it and or modify it under the terms of the gnu general public license",
     "gpl"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("under the terms of the gnu affero general public license", "agpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("all rights reserved", "all-rights-reserved"),
)


def words(text: Column) -> Column:
    """The text's words in lower case: runs of digits, letters and non-ASCII characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def runs(found: str) -> Column:
    """A hash of each run of :data:`RUN` words in the array column ``found``."""
    starts = F.when(F.size(found) >= RUN, F.sequence(F.lit(0), F.size(found) - RUN)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + j) for j in range(RUN))))


def templates(spark: SparkSession) -> DataFrame:
    """(run, place, notice, label, phrase, length): where each known notice has which run."""
    known = [*((text, label, True) for text, label in PHRASES), *((text, label, False) for text, label in NOTICES)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(known)],
                                  "notice int, text string, label string, phrase boolean")
    return (table.withColumn("words", words(F.col("text")))
            .select("notice", "label", "phrase", F.size("words").alias("length"),
                    F.posexplode(runs("words")).alias("place", "run")))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: the rows of ``docs`` as (row, id, n_words), and the spans found as (row, label,
    phrase, first_word, end_word, coverage).

    A span with ``phrase`` stands word for word, one for each place; others cover
    :data:`COVERED` of a notice or more. NULL and empty texts have no words and no spans.
    Repeated rows are scanned each, and an empty table gives two empty tables.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        words(F.col(text_col)).alias("words"))
    # Place 0 stands for the row itself, so that texts without any match are kept by the join.
    places = texts.select("row", "id", F.size("words").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(None).cast("long")), runs("words"))).alias("at", "run"))
    known = F.broadcast(templates(docs.sparkSession))  # the constants above, whatever the corpus
    votes = stored(places.join(known, "run", "left").where("notice is not null or at = 0")
                   .withColumn("diagonal", F.col("at") - 1 - F.col("place")).drop("run"), "licence_votes")

    diagonals = (votes.where("notice is not null")
                 .groupBy("row", "notice", "label", "phrase", "length", "diagonal")
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")))
    exact = diagonals.where(F.col("phrase") & (F.size("places") == F.col("length") - RUN + 1)).select(
        "row", "label", "phrase", F.col("diagonal").alias("first_word"),
        (F.col("diagonal") + F.col("length")).alias("end_word"), F.lit(1.0).alias("coverage"))

    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along)
                        > F.least(F.lit(NEAR), F.col("length") - 1)).cast("int"), F.lit(0))
    merged = (diagonals.where("not phrase").withColumn("apart", apart)
              .withColumn("span", F.sum("apart").over(along))
              .groupBy("row", "notice", "label", "phrase", "length", "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   (F.min("first") - 1).alias("first_word"), (F.max("last") - 1 + RUN).alias("end_word")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda place: F.sequence(place, place + RUN - 1))))) / F.col("length")
    similar = (merged.withColumn("coverage", covered)
               .where((F.col("coverage") >= COVERED)
                      & (F.col("end_word") - F.col("first_word") <= LONGEST * F.col("length")))
               .select("row", "label", "phrase", "first_word", "end_word", "coverage"))
    return votes.where("at = 0").select("row", "id", "n_words"), exact.unionByName(similar)


def licence_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: its words, the places of known phrases, and all licences
    found with the best coverage of a notice."""
    rows, spans = scan_licences(spark.read.parquet(f"{location}/documents.parquet"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(labels), ",")

    found = spans.groupBy(F.col("row").alias("_row")).agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).alias("last_word"),
        listed(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base_labels"),
        listed(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    return rows.join(found, F.col("row") == F.col("_row"), "left").select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
