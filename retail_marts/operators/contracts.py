"""Column contracts: promised names, types and required (non-NULL) columns.

A contract is checked in two places. Names and types are compared with the
DataFrame's schema on the driver, before any job starts. Required columns are
guarded inside the write itself: :func:`guard_required` wraps each one in
``raise_error`` so that a NULL fails the write's tasks and the job aborts before
its output is committed, without a separate pass over the data.
"""

from __future__ import annotations

import re

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("expected", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
])


#: Column metadata entry that holds the description of the whole table. It is stored in the
#: files themselves, so it is never apart from the data.
TABLE_DESCRIPTION = "table_description"


def table_description(df: DataFrame) -> str | None:
    """The description that a published table carries, also after it is read back."""
    return next((f.metadata[TABLE_DESCRIPTION] for f in df.schema.fields if TABLE_DESCRIPTION in f.metadata), None)


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def parse_type(name: str) -> T.DataType:
    """Spark type for a contract type name such as ``bigint`` or ``decimal(18,2)``."""
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


class ContractViolation(Exception):
    """Raised when a DataFrame breaks its table's contract; nothing is written."""


@dataclass(frozen=True)
class Contract:
    """Promised shape of a published table."""

    table: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, name: str) -> str | None:
        return dict(self.columns).get(name)

    def with_column(self, name: str, dtype: str, description: str = "") -> "Contract":
        """The contract extended by one column, appended last."""
        descs = dict(self.column_descriptions)
        if description:
            descs[name] = description
        return Contract(self.table, self.columns + ((name, dtype),), self.required,
                        self.primary_key, self.description, descs)

    def schema(self) -> T.StructType:
        """The contract as a Spark schema with column descriptions as comments. The first
        column also carries the table's description (see :func:`table_description`)."""
        def notes(i: int, name: str) -> dict[str, str]:
            comment = self.column_descriptions.get(name)
            return ({"comment": comment} if comment else {}) | (
                {TABLE_DESCRIPTION: self.description} if i == 0 and self.description else {})

        return T.StructType([T.StructField(n, parse_type(t), n not in self.required, notes(i, n))
                             for i, (n, t) in enumerate(self.columns)])


def schema_violations(schema: T.StructType, contract: Contract) -> list[tuple]:
    """Name and type differences, as (column, problem, expected) triples."""
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = []
    for name, dtype in contract.columns:
        if name not in actual:
            out.append((name, "missing_column", dtype))
        elif actual[name] != dtype:
            out.append((name, "wrong_type", dtype))
    for f in schema.fields:
        if contract.type_of(f.name) is None:
            out.append((f.name, "extra_column", None))
    return out


def contract_violations(df: DataFrame, contract: Contract,
                        table_name: str | None = None) -> DataFrame:
    """Every breach of ``contract`` by ``df``, one row each (see ``VIOLATION_SCHEMA``).

    Schema breaches come from the schema alone; NULLs in required columns are
    counted in one aggregate pass over ``df``. Column order alone is no breach.
    """
    spark = df.sparkSession
    name = table_name or contract.table
    static = [(name, c, p, e, None) for c, p, e in schema_violations(df.schema, contract)]
    result = spark.createDataFrame(static, VIOLATION_SCHEMA)
    present = [c for c in contract.required if c in df.columns]
    if present:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n"))
            for c in present])).alias("s"))
        nulls = stacked.where(F.col("s.n") > 0).select(
            F.lit(name).alias("table_name"), F.col("s.column_name"),
            F.lit("null_in_required").alias("problem"),
            _expected_type(contract),
            F.col("s.n").alias("rows_affected"))
        result = result.unionByName(nulls)
    return result


def _expected_type(contract: Contract):
    mapping = F.create_map(*[x for n, t in contract.columns for x in (F.lit(n), F.lit(t))])
    return mapping[F.col("s.column_name")].alias("expected")


def guard_required(df: DataFrame, required: Sequence[str], table: str) -> DataFrame:
    """Make any NULL in a required column fail the job that evaluates ``df``."""
    out = []
    for c in df.columns:
        if c in required:
            out.append(F.when(F.col(c).isNull(), F.raise_error(F.lit(
                f"contract of {table}: NULL in required column {c}")).cast(
                    df.schema[c].dataType)).otherwise(F.col(c)).alias(c, metadata=df.schema[c].metadata))
        else:
            out.append(F.col(c))
    return df.select(*out)


def enforce_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Check names and types now (raising :class:`ContractViolation`), then return
    ``df`` in contract order, typed as promised, with required columns guarded."""
    problems = schema_violations(df.schema, contract)
    if problems:
        raise ContractViolation(f"{contract.table}: " + "; ".join(
            f"{c} {p}" + (f" (expected {e})" if e else "") for c, p, e in problems))
    schema = contract.schema()
    typed = df.select(*[F.col(f.name).alias(f.name, metadata=f.metadata)
                        for f in schema.fields])
    return guard_required(typed, contract.required, contract.table)


def check_contract(df: DataFrame, contract: Contract) -> None:
    """Raise :class:`ContractViolation` if ``df`` breaks ``contract`` in any way
    (runs one aggregate job when the schema matches)."""
    enforce = schema_violations(df.schema, contract)
    if enforce:
        enforce_contract(df, contract)
    present = [c for c in contract.required if c in df.columns]
    if present:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).first()
        bad = {c: row[c] for c in present if row[c]}
        if bad:
            raise ContractViolation(f"{contract.table}: NULL in required columns {bad}")

