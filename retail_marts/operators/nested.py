"""Flattening nested order payloads into one row per line item."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Declared shape of an order's line items.
ITEM_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
]))

#: Line-item fields as ``{output column: (payload field, type)}``.
ITEM_FIELDS = {
    "product_id": ("id", "string"),
    "product_name": ("name", "string"),
    "unit_price": ("price", "double"),
    "quantity": ("qty", "bigint"),
}


def explode_items(df: DataFrame, array_col: str, fields: Mapping[str, tuple[str, str]],
                  keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per array element with typed struct fields.

    Not an outer explode: NULL or empty arrays give no rows. A NULL element gives
    one row whose fields are all NULL. Only the listed fields are read, so the
    Parquet scan can prune the rest of the payload.
    """
    keep_cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    exploded = df.select(*keep_cols, F.explode(F.col(array_col)).alias("_item"))
    kept_names = [c for c in exploded.columns if c != "_item"]
    return exploded.select(
        *[F.col(c) for c in kept_names],
        *[F.col("_item").getField(src).cast(dtype).alias(out)
          for out, (src, dtype) in fields.items()],
    )


def json_text_schema(fields: Mapping[str, tuple[str, str]]) -> T.ArrayType:
    """Array-of-struct schema reading every listed payload field as text."""
    return T.ArrayType(T.StructType(
        [T.StructField(src, T.StringType()) for src, _ in fields.values()]))


def explode_json_items(df: DataFrame, json_col: str, fields: Mapping[str, tuple[str, str]],
                       keep: Sequence[str | Column] = ()) -> DataFrame:
    """Same as :func:`explode_items` when the payload is JSON text.

    Fields are parsed as text and cast afterwards, so a quoted number still
    reads. NULL, empty or malformed text parses to NULL and gives no rows.
    """
    parsed = df.withColumn(json_col, F.from_json(F.col(json_col), json_text_schema(fields)))
    return explode_items(parsed, json_col, fields, keep)


def array_size_or_null(col: str | Column) -> Column:
    """Number of elements (NULL elements included); NULL for a NULL array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.size(c))
