"""Ranked lexical search: the best documents for each item of a query set.

Only terms that occur in items can score, so a document is reduced to its bag: how often it
holds each of them, and its length class ``m``. Many documents share one bag, above all
copies and texts with few such terms. Bags are found by hash, compared in full, and scored
once; the documents of the best bags are then listed in the order of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import slices, stored, with_results

#: Documents returned for each item.
BEST = 50
#: Items searched for at a time; their terms travel with the tasks.
BLOCK_ITEMS = 1000
#: Bags scored at a time.
BATCH_ROWS = 500

#: Terms are made of digits, letters and all characters beyond ASCII; A to Z are lower-cased.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8; none for NULL."""
    return (text or "").encode().translate(_LETTERS).split()


def _bags(texts: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(id, n_terms, bag) for rows with terms; a bag is (term number, occurrences) in order."""
    def bag(text: str | None) -> tuple[int, bytes]:
        words = terms(text)
        held, times = np.unique([number[word] for word in words if word in number], return_counts=True)
        return len(words), np.column_stack([held, times]).astype("<i8").tobytes()

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield with_results(part.select(["id"]), map(bag, part["text"].to_pylist()), ["n_terms", "bag"],
                               [pa.int64(), pa.binary()])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(restrict, f"id {id_type}, n_terms long, bag binary").where("n_terms > 0")


def _term_documents(bags: DataFrame, n_terms: int) -> np.ndarray:
    """In how many rows each term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["bag"]), "<i8")[::2], minlength=n_terms)
        yield pd.DataFrame({"term": np.flatnonzero(total), "documents": total[total > 0]})

    found = (bags.select("bag").mapInPandas(count, "term long, documents long")
             .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())
    documents = np.zeros(n_terms, np.int64)
    documents[found["term"].to_numpy()] = found["documents"].to_numpy()
    return documents


def _best_bags(classes: DataFrame, weight: np.ndarray, items_of: list[np.ndarray], n_items: int, best: int) -> DataFrame:
    """(item, score, class): for each item its ``best`` bags by score, then by first id.

    A document among the best belongs to one of these: each bag before its own holds a
    document that comes before it."""
    starts = np.cumsum([0, *map(len, items_of)])
    items = np.concatenate([*items_of, np.empty(0, np.int64)]).astype(np.int64)

    def leading(found: pd.DataFrame) -> pd.DataFrame:
        ordered = found.sort_values(["item", "score", "first_id"], ascending=[True, False, True])
        return ordered[ordered.groupby("item").cumcount() < best]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, least = None, np.zeros(n_items, np.int64)
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.iloc[at:at + BATCH_ROWS]
                held = np.frombuffer(b"".join(batch["bag"]), "<i8").reshape(-1, 2)
                row = np.repeat(np.arange(len(batch)), batch["bag"].map(len).to_numpy() // 16)
                term, times = held.T
                part = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * batch["m"].to_numpy()[row]))
                spread = starts[term + 1] - starts[term]
                place = np.arange(spread.sum()) - np.repeat(spread.cumsum() - spread, spread)
                scores = np.zeros((len(batch), n_items), np.int64)
                np.add.at(scores, (np.repeat(row, spread), items[np.repeat(starts[term], spread) + place]),
                          np.repeat(part, spread))
                rows, columns = np.nonzero((scores > 0) & (scores >= least))
                if len(rows):
                    found = pd.DataFrame({"item": columns, "score": scores[rows, columns],
                                          "first_id": batch["first_id"].to_numpy()[rows],
                                          "class": batch["class"].to_numpy()[rows]})
                    top = leading(found if top is None else pd.concat([top, found]))
                    full = top.groupby("item")["score"].agg(["size", "min"]).query(f"size == {best}")
                    least[full.index] = full["min"]
        if top is not None:
            yield top

    id_type = classes.schema["first_id"].dataType.simpleString()
    found = classes.mapInPandas(score, f"item long, score long, first_id {id_type}, class long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "class")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).drop("place", "first_id")


def _search_block(texts: DataFrame, item_terms: list[set[bytes]], best: int) -> DataFrame:
    """(item, rank, id, score) for items numbered from 0."""
    number = {term: i for i, term in enumerate(sorted(set().union(*item_terms)))}
    items_of = [[] for _ in number]
    for item, held in enumerate(item_terms):
        for term in held:
            items_of[number[term]].append(item)

    bags = stored(_bags(texts, number), "term_bags")
    documents, length = bags.agg(F.count("n_terms"), F.sum("n_terms")).first()
    length = length or 1
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                       for n in _term_documents(bags, len(number)).tolist()], np.int64)

    relative = F.expr("cast(50 as decimal(2,0)) * cast(n_terms as decimal(17,0)) * "  # may pass 64 bits
                      f"cast({documents} as decimal(17,0)) div cast({length} as decimal(19,0))")
    members = (bags.where("id is not null and octet_length(bag) > 0")
               .select("id", (50 + relative).alias("m"), "bag")
               .withColumn("hash", F.xxhash64("m", "bag")))
    same = ["hash", "m", "bag"]  # the hash deals out and finds, the rest verifies
    classes = stored(members.groupBy(*same).agg(F.min("id").alias("first_id"))
                     .withColumn("class", F.monotonically_increasing_id()), "bag_classes")
    top = stored(_best_bags(classes, weight, [np.array(x, np.int64) for x in items_of], len(item_terms), best),
                 "best_bags", bounded=True)
    wanted = classes.join(top.select("class").distinct(), "class", "left_semi").select("class", *same)
    first = Window.partitionBy("class").orderBy("id")
    listed = (members.join(wanted, same).select("class", "id")
              .withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= best))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (top.join(listed, "class").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).select("item", "rank", "id", "score"))


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item id, ``rank``, document id, ``score``): for each row of ``items`` the ``best``
    documents that score above 0, equal scores by ascending id.

    NULL texts have no terms. Documents without an id count towards the statistics but are
    not ranked; repeated rows are ranked each, and so are repeated items. Without documents
    or items the result is empty. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found, block = None, []

    def add(found: DataFrame | None, block: list) -> DataFrame:
        ids = docs.sparkSession.createDataFrame(
            [(i, row[0]) for i, row in enumerate(block)],
            f"item long, `{item_col}` {items.schema[item_col].dataType.simpleString()}")
        ranked = (_search_block(texts, [set(terms(row[1])) for row in block], best).join(F.broadcast(ids), "item")
                  .select(item_col, "rank", F.col("id").alias(id_col), "score"))
        return ranked if found is None else found.unionByName(ranked)

    for row in items.select(item_col, item_text_col).toLocalIterator():
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            found, block = add(found, block), []
    return add(found, block) if block or found is None else found


def search_report(spark: SparkSession, location: str) -> DataFrame:
    """The 50 best ``documents`` for each item of ``benchmark``."""
    found = search(spark.read.parquet(f"{location}/documents.parquet"),
                   spark.read.parquet(f"{location}/benchmark.parquet"))
    return found.withColumn("rank", F.col("rank").cast("int"))
