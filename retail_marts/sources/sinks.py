"""Publishing results: views, fully rebuilt tables and month-partitioned facts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retail_marts.operators.contracts import (
    TABLE_DESCRIPTION,
    Contract,
    check_contract,
    enforce_contract,
)
from retail_marts.session import job_folder


def view_sink(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view; no data is copied."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as Spark column comments (kept in the Parquet schema)."""
    return df.select(*[
        F.col(c).alias(c, metadata={**df.schema[c].metadata, "comment": comments[c]})
        if c in comments else F.col(c) for c in df.columns])


def table_sink(df: DataFrame, path: str, contract: Contract | None = None,
               description: str | None = None, comments: Mapping[str, str] | None = None,
               name: str | None = None, partition_by: Sequence[str] = (),
               precheck: bool = False) -> DataFrame:
    """Rebuild the table at ``path`` in full from ``df``; return it as stored.

    With a ``contract``, names and types are checked before any job runs and a
    NULL in a required column fails the write job before it commits. Column
    descriptions become column comments, and the table's ``description`` is stored with
    them (read it back with ``table_description``); with ``name`` the table is also
    registered in the session catalog with ``description`` as its comment.
    Running it again with the same input gives the same table. ``precheck``
    also counts NULLs in required columns before writing (one extra pass) and
    refuses the write without starting it.

    Where a table is stored already, the new one is first written in full to
    the shared work folder, so that a breach or a failed job leaves the old
    table as it was.
    """
    if contract is not None and precheck:
        check_contract(df, contract)
    if contract is not None:
        df = enforce_contract(df, contract)
        comments = {**contract.column_descriptions, **(comments or {})}
        description = description or contract.description
    if comments:
        df = with_comments(df, comments)
    if description:
        first, *others = df.columns
        df = df.select(F.col(first).alias(first, metadata={**df.schema[first].metadata,
                                                           TABLE_DESCRIPTION: description}), *others)
    spark = df.sparkSession
    if read_if_exists(spark, path) is not None:
        candidate = job_folder(spark, "candidate")
        df.write.parquet(candidate)
        df = spark.read.parquet(candidate)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet",
                                  description=description or "")
    return spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet. A table that
    is there but can't be read is an error, not a missing one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions ``df`` holds rows for (dynamic overwrite).

    Untouched partitions stay as they are; a failed job leaves every partition
    as it was, because replaced partitions move in only when the job commits.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
