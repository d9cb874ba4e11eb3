"""Audits of the raw and staged data: time formats, declared line counts,
overlapping validity windows and how late orders land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import classify_time_text, normalize_timestamp
from retail_marts.operators.nested import array_size_or_null
from retail_marts.operators.ranking import below_counts
from retail_marts.plans.core import CORE_SQL, core
from retail_marts.plans.sqlref import with_ctes
from retail_marts.plans.staging import NORMALIZE_TIMESTAMP_SQL
from retail_marts.sources.raw import RawTables

#: Lateness buckets: (name, lower bound in hours inclusive, upper bound exclusive).
LAG_BUCKETS = (("under_6h", 0, 6), ("6h_to_24h", 6, 24), ("1d_to_3d", 24, 72),
               ("3d_to_7d", 72, 168), ("over_7d", 168, None))


def order_time_format_audit(raw_sales: DataFrame) -> DataFrame:
    """Per text shape of raw ``order_datetime`` (all rows, deleted and repeated
    included): rows, rows that fail to parse, least and greatest parsed time."""
    t = normalize_timestamp("order_datetime")
    return raw_sales.groupBy(classify_time_text("order_datetime").alias("time_form")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(t.isNull()).alias("unparsed_rows"),
        F.min(t).alias("min_time"), F.max(t).alias("max_time"))


def line_item_count_mismatch(stg_sales: DataFrame) -> DataFrame:
    """Staged orders whose declared line count is NULL or differs from the payload size."""
    items = array_size_or_null("ordered_products")
    out = stg_sales.select("sales_order_id", "_fivetran_synced", "number_of_line_items",
                           items.alias("payload_items"))
    return out.where(F.col("number_of_line_items").isNull() | F.col("payload_items").isNull()
                     | (F.col("number_of_line_items") != F.col("payload_items")))


def customer_validity_overlaps(stg_customers: DataFrame) -> DataFrame:
    """Pairs of versions of one business key whose ``[valid_from, valid_to)``
    windows share an instant (NULL ``valid_to`` is open-ended).

    Output-sensitive: versions get global positions in (key, valid_from, id)
    order; the versions overlapping version *a* from later in that order are
    exactly the positions after *a* up to the last version of the key that
    starts before *a* ends. Only those pairs are generated, so a key with many
    versions costs its actual overlaps, not all of its pairs.
    """
    v = stg_customers.where(F.col("valid_from").isNotNull() & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))).select(
        "customer_business_key", "customer_id", "valid_from", "valid_to")
    v = v.withColumn("_sort", F.struct(F.col("customer_business_key").alias("k"),
                                       F.lit(0).alias("open"), F.col("valid_from").alias("t"),
                                       F.col("customer_id").alias("i")))
    # Probe: just past the last version of the key that starts before this one ends.
    v = v.withColumn("_probe", F.struct(
        F.col("customer_business_key").alias("k"),
        F.when(F.col("valid_to").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("open"),
        F.col("valid_to").alias("t"), F.lit(None).cast("bigint").alias("i")))
    counts = below_counts(v, "_sort", v, "_probe")
    pos = counts.select(F.col("value").alias("_pv"), F.col("below").alias("_pos"))
    hi = counts.select(F.col("value").alias("_hv"), F.col("below").alias("_hi"))
    placed = (v.join(pos, v["_sort"] == pos["_pv"]).join(hi, v["_probe"] == hi["_hv"])
              .select("customer_business_key", "customer_id", "valid_from", "valid_to",
                      "_pos", "_hi"))
    firsts = placed.where(F.col("_hi") > F.col("_pos") + 1).select(
        "customer_business_key", F.col("customer_id").alias("_ida"),
        F.col("valid_from").alias("_fa"), F.col("valid_to").alias("_ta"),
        F.explode(F.sequence(F.col("_pos") + 1, F.col("_hi") - 1)).alias("_other"))
    seconds = placed.select(F.col("_pos").alias("_other"), F.col("customer_id").alias("_idb"),
                            F.col("valid_from").alias("_fb"), F.col("valid_to").alias("_tb"))
    pairs = firsts.join(seconds, "_other")
    end = F.when(F.col("_ta").isNull(), F.col("_tb")).when(F.col("_tb").isNull(), F.col("_ta")) \
        .otherwise(F.least("_ta", "_tb"))
    return pairs.select(
        "customer_business_key",
        F.least("_ida", "_idb").alias("customer_id_a"),
        F.greatest("_ida", "_idb").alias("customer_id_b"),
        F.greatest("_fa", "_fb").alias("overlap_start"), end.alias("overlap_end"))


def order_arrival_lateness(stg_sales: DataFrame) -> DataFrame:
    """Rows and distinct orders per lateness bucket (sync time minus order time)."""
    lag_h = (F.unix_micros("_fivetran_synced") - F.unix_micros("order_datetime")) / F.lit(3.6e9)
    bucket = F.when(F.col("order_datetime").isNull(), F.lit("unknown")) \
        .when(lag_h < 0, F.lit("negative"))
    for name, lo, hi in LAG_BUCKETS:
        bucket = bucket.when(lag_h < hi, F.lit(name)) if hi is not None else \
            bucket.otherwise(F.lit(name))
    return stg_sales.groupBy(bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sales_order_id").alias("orders"))


def order_redelivery_audit(raw_sales: DataFrame) -> DataFrame:
    """Orders that landed more than once, and how: per order id the number of
    landings, of distinct contents (every column but the sync time), of exact
    repeats (landings equal to another landing), of soft deletes, the first and
    last sync time, and whether the newest landing is a delete.

    These are the rows an incremental load by order time mishandles: edits and
    deletions of old orders never move past the high-water mark. Rows are
    grouped by their whole content first (combining repeats map-side), then by
    order id.
    """
    content = [c for c in raw_sales.columns if c != "_fivetran_synced"]
    per_content = raw_sales.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_fivetran_synced").alias("_last"),
        F.min("_fivetran_synced").alias("_first"))
    deleted = F.col("_fivetran_deleted").eqNullSafe(F.lit(True))
    out = per_content.groupBy(F.col("id").alias("sales_order_id")).agg(
        F.sum("_n").alias("landings"), F.count(F.lit(1)).alias("distinct_contents"),
        F.sum(F.when(deleted, F.col("_n")).otherwise(F.lit(0))).alias("deleted_landings"),
        F.min("_first").alias("first_synced_at"), F.max("_last").alias("last_synced_at"),
        F.max(F.struct(F.col("_last"), deleted.alias("d"))).alias("_newest"))
    return out.where(F.col("landings") > 1).select(
        "sales_order_id", F.col("landings").cast("bigint"),
        F.col("distinct_contents").cast("bigint"),
        (F.col("landings") - F.col("distinct_contents")).cast("bigint").alias("exact_repeats"),
        F.col("deleted_landings").cast("bigint"), "first_synced_at", "last_synced_at",
        F.col("_newest.d").alias("newest_is_delete"))


# ---------------------------------------------------------------- jobs

def order_time_format_audit_job(spark: SparkSession, location: str) -> DataFrame:
    return order_time_format_audit(RawTables(spark, location)("sales_orders"))


def line_item_count_mismatch_job(spark: SparkSession, location: str) -> DataFrame:
    return line_item_count_mismatch(core(spark, location).stg.sales_orders())


def customer_validity_overlaps_job(spark: SparkSession, location: str) -> DataFrame:
    return customer_validity_overlaps(core(spark, location).stg.customers())


def order_redelivery_audit_job(spark: SparkSession, location: str) -> DataFrame:
    return order_redelivery_audit(RawTables(spark, location)("sales_orders"))


def order_arrival_lateness_job(spark: SparkSession, location: str) -> DataFrame:
    return order_arrival_lateness(core(spark, location).stg.sales_orders())


# ---------------------------------------------------------------- the same in SQL

_T = NORMALIZE_TIMESTAMP_SQL.replace("{s}", "order_datetime")

ORDER_TIME_FORMAT_AUDIT_SQL = f"""
SELECT time_form, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS unparsed_rows,
       min(t) AS min_time, max(t) AS max_time
FROM (SELECT {_T} AS t,
        CASE WHEN order_datetime IS NULL THEN 'null'
             WHEN regexp_full_match(order_datetime, '\\d{{1,10}}') THEN 'digits_10'
             WHEN regexp_full_match(order_datetime, '\\d{{11,}}') THEN 'digits_long'
             WHEN regexp_full_match(order_datetime,
                  '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?[+-]\\d{{2}}:\\d{{2}}')
               THEN 'iso_offset'
             WHEN regexp_full_match(order_datetime,
                  '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') THEN 'iso_t'
             WHEN regexp_full_match(order_datetime,
                  '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') THEN 'iso_space'
             ELSE 'other' END AS time_form
      FROM sales_orders)
GROUP BY 1"""

LINE_ITEM_COUNT_MISMATCH_SQL = with_ctes(CORE_SQL, """
SELECT sales_order_id, _fivetran_synced, number_of_line_items,
       CAST(len(ordered_products) AS INTEGER) AS payload_items
FROM stg_sales_orders
WHERE number_of_line_items IS NULL OR ordered_products IS NULL
   OR number_of_line_items <> len(ordered_products)""")

CUSTOMER_VALIDITY_OVERLAPS_SQL = with_ctes(CORE_SQL + [
    ("v", """
SELECT customer_business_key, customer_id, valid_from, valid_to FROM stg_customers
WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"""),
], """
SELECT a.customer_business_key, a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
       greatest(a.valid_from, b.valid_from) AS overlap_start,
       CASE WHEN a.valid_to IS NULL THEN b.valid_to WHEN b.valid_to IS NULL THEN a.valid_to
            ELSE least(a.valid_to, b.valid_to) END AS overlap_end
FROM v a JOIN v b ON a.customer_business_key = b.customer_business_key
 AND a.customer_id < b.customer_id
 AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '294000-01-01 00:00:00')
 AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '294000-01-01 00:00:00')""")

ORDER_ARRIVAL_LATENESS_SQL = with_ctes(CORE_SQL, """
SELECT lag_bucket, count(*) AS rows, count(DISTINCT sales_order_id) AS orders
FROM (SELECT sales_order_id,
        CASE WHEN order_datetime IS NULL THEN 'unknown'
             WHEN lag_h < 0 THEN 'negative' WHEN lag_h < 6 THEN 'under_6h'
             WHEN lag_h < 24 THEN '6h_to_24h' WHEN lag_h < 72 THEN '1d_to_3d'
             WHEN lag_h < 168 THEN '3d_to_7d' ELSE 'over_7d' END AS lag_bucket
      FROM (SELECT *, (epoch_us(_fivetran_synced) - epoch_us(order_datetime)) / 3.6e9 AS lag_h
            FROM stg_sales_orders))
GROUP BY 1""")

ORDER_REDELIVERY_AUDIT_SQL = """
WITH per_content AS (
  SELECT id, _fivetran_deleted IS NOT DISTINCT FROM true AS d, count(*) AS n,
         max(CAST(_fivetran_synced AS TIMESTAMP)) AS last_at,
         min(CAST(_fivetran_synced AS TIMESTAMP)) AS first_at
  FROM sales_orders
  GROUP BY id, order_number, order_datetime, customer_id, customer_name, number_of_line_items,
           ordered_products, clicked_items, promo_info, _fivetran_deleted)
SELECT id AS sales_order_id, CAST(sum(n) AS BIGINT) AS landings,
       count(*) AS distinct_contents, CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(CASE WHEN d THEN n ELSE 0 END) AS BIGINT) AS deleted_landings,
       min(first_at) AS first_synced_at, max(last_at) AS last_synced_at,
       arg_max(d, (last_at, d)) AS newest_is_delete
FROM per_content GROUP BY id HAVING sum(n) > 1"""
