"""Byte-level BPE: texts to token ids and back, by a rank file and the tiktoken library.

Token ids are kept as the little-endian unsigned 32-bit integers that training data
files hold, four bytes a token. Decoding joins the tokens' raw bytes, so it gives back
exactly the bytes that were encoded, also where a token ends inside a character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.common import slices, with_results

#: How texts are cut into pieces before merging; merges never cross a piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters after which a long text is cut at the next safe boundary.
SECTION_CHARS = 50_000

#: Every match of the pattern ends before white space that follows something else, and
#: none looks behind itself, so cutting there changes nothing.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


def sections(text: str, at_least: int = SECTION_CHARS) -> Iterator[str]:
    """``text`` in order, cut only at safe boundaries that are ``at_least`` apart."""
    start = 0
    while len(text) - start > at_least and (cut := _SAFE.search(text, start + at_least)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def read_ranks(path: str) -> bytes:
    """The rank file's content, about a megabyte whatever the corpus; it travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``token_ids`` and ``decoded``, the bytes
    that the ids give back.

    NULL is encoded like an empty text, and strings that look like special tokens are ordinary
    text. Repeated rows are encoded each; an empty table gives an empty result; other columns
    are ignored."""
    ranks = read_ranks(rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)

        def there_and_back(text: str | None) -> tuple[bytes, bytes]:
            parts = [encoding.encode_ordinary(part) for part in sections(text or "")]
            return (b"".join(np.array(ids, "<u4").tobytes() for ids in parts),
                    b"".join(map(encoding.decode_bytes, parts)))

        for part in slices(batches):
            yield with_results(part.select([0]), map(there_and_back, part.column(1).to_pylist()),
                               ["token_ids", "decoded"], [pa.binary(), pa.binary()])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {id_type}, token_ids binary, decoded binary")
            .select(F.col("id").alias(id_col), F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                    "token_ids", "decoded"))


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_report(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``: the number of tokens and digests of the ids and of
    the bytes decoded from them."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return encode_documents(docs, rank_path()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
