"""The loyalty programme over time: which segment customers have earned, and how they join,
leave and move between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.operators.history import SCD_FROM, SCD_TO
from retail_marts.operators.joins import lookup_left_join
from retail_marts.plans.core import CORE_SQL, current_customers
from retail_marts.plans.history import SNAPSHOT_CTES, customers_snapshot, extract_times
from retail_marts.plans.sqlref import with_ctes
from retail_marts.plans.staging import staged
from retail_marts.session import job_folder
from retail_marts.sources.raw import RawTables

#: Day of the tier review.
REVIEWED_AT = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def segments_in_force(stg_segments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Segments with a threshold that hold at ``as_of``; open ends always hold."""
    at = utc_instant(as_of)
    return stg_segments.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at)) & F.col("unit_threshold").isNotNull())


def loyalty_tier_review(customers: DataFrame, stg_segments: DataFrame,
                        as_of: dt.datetime = REVIEWED_AT) -> DataFrame:
    """Per current customer the segment that their lifetime units earn, and whether it is
    above, equal to or below the one they hold.

    The thresholds of a programme are a handful, so they travel as one sorted list, in which
    each customer's is looked up; customers aren't joined to segments to find it. Where
    segments share a threshold, the first id in byte order is earned.
    """
    segments = segments_in_force(stg_segments, as_of)
    tiers = segments.groupBy("unit_threshold").agg(F.min("loyalty_segment_id").alias("segment"))
    ladder = tiers.select(F.sort_array(F.collect_list(F.struct("unit_threshold", "segment")), asc=False)).scalar()
    held = segments.groupBy("loyalty_segment_id").agg(F.max("unit_threshold").alias("_held"))
    units = F.col("units_purchased")
    earned = F.col("_earned.unit_threshold")
    return (lookup_left_join(customers.select("customer_business_key", "loyalty_segment", "units_purchased"),
                             held, "loyalty_segment", "loyalty_segment_id")
            .withColumn("_ladder", ladder)
            .withColumn("_earned", F.get(F.filter("_ladder", lambda tier: tier["unit_threshold"] <= units), F.lit(0)))
            .select("customer_business_key", "loyalty_segment", "units_purchased",
                    F.col("_earned.segment").alias("earned_segment"),
                    F.when(units.isNull() | F.col("_held").isNull(), "unknown")
                    .when(earned > F.col("_held"), "upgrade").when(earned == F.col("_held"), "keep")
                    .otherwise("downgrade").alias("verdict")))


def loyalty_segment_movements(history: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Per run but the first: how many customer rows joined, left, moved or stayed, by segment
    before and after.

    Movements are read off the ends of versions: where one ends and the next begins at the
    same run, a row moved or stayed. Between its ends a version stays where it is; such
    versions are counted by their ends first, so no run needs a scan of its own.
    """
    later = F.array(*(F.lit(run) for run in runs[1:])).cast("array<timestamp>")
    versions = history.select("id", "loyalty_segment", SCD_FROM, SCD_TO)
    ends = versions.select("id", F.posexplode(F.array(
        F.struct(F.col(SCD_TO).alias("run_at"), "loyalty_segment"),
        F.struct(F.col(SCD_FROM).alias("run_at"), "loyalty_segment"))).alias("after", "end"))
    changed = (ends.select("id", "after", "end.*").where(F.array_contains(later, F.col("run_at")))
               .groupBy("id", "run_at").agg(
                   F.count_if(F.col("after") == 0).alias("was"), F.count_if(F.col("after") == 1).alias("is"),
                   F.max(F.when(F.col("after") == 0, F.col("loyalty_segment"))).alias("from_segment"),
                   F.max(F.when(F.col("after") == 1, F.col("loyalty_segment"))).alias("to_segment"))
               .withColumn("movement", F.when(F.col("was") == 0, "joined").when(F.col("is") == 0, "left")
                           .when(F.col("from_segment").eqNullSafe(F.col("to_segment")), "stayed").otherwise("moved"))
               .select("run_at", "movement", "from_segment", "to_segment", F.lit(1).cast("long").alias("n")))
    through = (versions.groupBy("loyalty_segment", SCD_FROM, SCD_TO).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("run_at", F.explode(F.filter(later, lambda run: (run > F.col(SCD_FROM)) & (
                   F.col(SCD_TO).isNull() | (run < F.col(SCD_TO))))))
               .select("run_at", F.lit("stayed").alias("movement"), F.col("loyalty_segment").alias("from_segment"),
                       F.col("loyalty_segment").alias("to_segment"), "n"))
    return (changed.unionByName(through).groupBy("run_at", "movement", "from_segment", "to_segment")
            .agg(F.sum("n").alias("customer_rows")))


def loyalty_tier_review_job(spark: SparkSession, location: str) -> DataFrame:
    stg = staged(spark, location)
    return loyalty_tier_review(current_customers(stg.customers()), stg.loyalty_segments())


def loyalty_segment_movements_job(spark: SparkSession, location: str) -> DataFrame:
    extracts = RawTables(spark, location)("customer_extracts")
    store = customers_snapshot(spark, extracts, job_folder(spark, "loyalty_segment_movements"))
    return loyalty_segment_movements(store.history(), extract_times(extracts))


LOYALTY_TIER_REVIEW_SQL = with_ctes(CORE_SQL + [
    ("in_force", """
SELECT * FROM stg_loyalty_segments WHERE unit_threshold IS NOT NULL
  AND (valid_from IS NULL OR valid_from <= TIMESTAMP '2026-01-02 00:00:00')
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-01-02 00:00:00')"""),
    ("reviewed", """
SELECT customer_business_key, loyalty_segment, units_purchased,
       (SELECT loyalty_segment_id FROM in_force WHERE unit_threshold <= units_purchased
        ORDER BY unit_threshold DESC, loyalty_segment_id LIMIT 1) AS earned_segment,
       (SELECT max(unit_threshold) FROM in_force WHERE unit_threshold <= units_purchased) AS earned,
       (SELECT max(unit_threshold) FROM in_force WHERE loyalty_segment_id = loyalty_segment) AS held
FROM current_customers"""),
], """
SELECT customer_business_key, loyalty_segment, units_purchased, earned_segment,
       CASE WHEN units_purchased IS NULL OR held IS NULL THEN 'unknown' WHEN earned > held THEN 'upgrade'
            WHEN earned = held THEN 'keep' ELSE 'downgrade' END AS verdict
FROM reviewed""")

LOYALTY_SEGMENT_MOVEMENTS_SQL = with_ctes(SNAPSHOT_CTES + [
    ("sides", """
SELECT c.extract_at AS run_at, h.id, h.loyalty_segment,
       h.scd_valid_from < c.extract_at AND (h.scd_valid_to IS NULL OR h.scd_valid_to >= c.extract_at) AS was,
       h.scd_valid_from <= c.extract_at AND (h.scd_valid_to IS NULL OR h.scd_valid_to > c.extract_at) AS still
FROM copies c CROSS JOIN snapshot_history h WHERE c.k > 1"""),
    ("moves", """
SELECT run_at, id, count(*) FILTER (WHERE was) AS was, count(*) FILTER (WHERE still) AS still,
       max(loyalty_segment) FILTER (WHERE was) AS from_segment, max(loyalty_segment) FILTER (WHERE still) AS to_segment
FROM sides WHERE was OR still GROUP BY 1, 2"""),
], """
SELECT run_at, CASE WHEN was = 0 THEN 'joined' WHEN still = 0 THEN 'left'
                    WHEN from_segment IS NOT DISTINCT FROM to_segment THEN 'stayed' ELSE 'moved' END AS movement,
       from_segment, to_segment, count(*) AS customer_rows
FROM moves GROUP BY ALL""")
