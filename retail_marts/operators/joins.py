"""The three join shapes of the marts.

All are single-key equi-joins without hints: the planner broadcasts a side only
when its measured size is under the broadcast threshold, and adaptive
execution splits a join partition that a hot key makes too large. Callers
pre-aggregate the fact side where they can, so the join sees one row per key
and group rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_left_join(left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str
                     ) -> DataFrame:
    """Add lookup attributes; unmatched rows get NULLs. Exact equality (case and
    spaces matter); a lookup key present twice gives the row twice."""
    renamed = lookup.withColumnRenamed(lookup_key, "_lookup_key")
    return left.join(renamed, F.col(left_key) == F.col("_lookup_key"), "left").drop("_lookup_key")


def fact_dim_join(facts: DataFrame, dims: DataFrame, fact_key: str = "customer_id",
                  dim_key: str = "customer_business_key") -> DataFrame:
    """Facts with their dimension rows; facts without a match (unknown, NULL or
    re-cased keys) drop out. The dimension key column is not carried."""
    renamed = dims.withColumnRenamed(dim_key, "_dim_key")
    return facts.join(renamed, F.col(fact_key) == F.col("_dim_key"), "inner").drop("_dim_key")


def snowflake_join(facts: DataFrame, dims: DataFrame, lookup: DataFrame,
                   fact_key: str = "customer_id", dim_key: str = "customer_business_key",
                   dim_lookup_key: str = "loyalty_segment",
                   lookup_key: str = "loyalty_segment_id") -> DataFrame:
    """Inner join to the dimension, then a left join from it to its lookup table;
    every joined combination is kept."""
    return lookup_left_join(fact_dim_join(facts, dims, fact_key, dim_key), lookup,
                            dim_lookup_key, lookup_key)
