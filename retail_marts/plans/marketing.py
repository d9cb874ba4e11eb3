"""Marketing marts and customer analyses over the published sales fact and
customer dimension.

Sales join customers on the business key (fact ``customer_id`` =
``customer_business_key``), exactly, so unknown, NULL or re-cased keys drop out
of inner joins. The guest-checkout key holds a large share of sales; every
mart therefore aggregates sales per customer (map-side) *before* the join, so
the join and its shuffle see one row per customer and group instead of one
per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.functions.columns import conditional_count_distinct, safe_ratio
from retail_marts.operators.aggregates import multi_count_distinct
from retail_marts.operators.joins import fact_dim_join, snowflake_join
from retail_marts.operators.ranking import count_below
from retail_marts.plans.core import CORE_SQL, core
from retail_marts.plans.sqlref import with_ctes
from retail_marts.session import shared_root

RFM_AS_OF = dt.datetime(2026, 1, 2)


def _per_customer_orders(sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Sales pre-aggregated to (customer_id, order_number): revenue and units."""
    return sales.groupBy("customer_id", "order_number", *(extra or [])).agg(
        F.sum("line_revenue").alias("_rev"), F.sum("quantity").alias("_units"))


def mart_customer_loyalty(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """By segment, segment description and region: distinct buyers and orders,
    units, revenue and average basket value."""
    pre = _per_customer_orders(sales)
    cust = customers.select("customer_business_key", "loyalty_segment",
                            "loyalty_segment_description", "region")
    joined = fact_dim_join(pre, cust)
    out = multi_count_distinct(
        joined, ["loyalty_segment", "loyalty_segment_description", "region"],
        {"customer_count": "customer_id", "order_count": "order_number"},
        extra=[F.sum("_units").cast("bigint").alias("total_units"),
               F.sum("_rev").alias("total_revenue")])
    return out.withColumn("avg_basket_value", safe_ratio("total_revenue", "order_count"))


def mart_segment_region_rollup(sales: DataFrame, customers: DataFrame,
                               segments: DataFrame) -> DataFrame:
    """By customer region: active buyers, distinct segments, revenue and buyers whose
    lifetime units meet their segment's threshold. Every joined combination
    counts, so repeated dimension or segment rows repeat a customer's revenue."""
    per_cust = sales.groupBy("customer_id").agg(F.sum("line_revenue").alias("_rev"))
    cust = customers.select("customer_business_key", "loyalty_segment", "region",
                            "units_purchased")
    seg = segments.select("loyalty_segment_id", F.col("unit_threshold").alias("_threshold"))
    joined = snowflake_join(per_cust, cust, seg)
    meets = F.coalesce(F.col("units_purchased") >= F.col("_threshold"), F.lit(False))
    return multi_count_distinct(
        joined, ["region"],
        {"active_customers": "customer_id", "distinct_segments": "loyalty_segment"},
        extra=[F.sum("_rev").alias("total_revenue"),
               conditional_count_distinct(meets, "customer_id").alias(
                   "customers_meeting_threshold")])


def customer_revenue_aggregated(sales: DataFrame) -> DataFrame:
    """One row per non-NULL sales customer key: orders, units, revenue, first and last order."""
    return (sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("line_revenue").alias("total_revenue"),
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at")))


def _score(below: str, n: str):
    return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / F.col(n))).cast("int")


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of=RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) for every current customer.

    A score is ``1 + floor(5 * b / n)`` where ``b`` counts customers strictly worse
    on that measure, found with :func:`count_below` (no global window). Worse
    means greater or NULL recency, smaller frequency, smaller or NULL monetary.
    """
    as_of_ts = utc_instant(as_of)
    keys = customers.select("customer_business_key").distinct()
    per = (sales.where(F.col("order_datetime") < as_of_ts).groupBy("customer_id").agg(
        F.max("order_datetime").alias("_last"),
        F.count_distinct("order_number").alias("_freq"),
        F.sum("line_revenue").alias("_money")))
    j = keys.join(per, keys["customer_business_key"] == per["customer_id"], "left")
    base = j.select(
        "customer_business_key",
        F.datediff(as_of_ts.cast("date"), F.col("_last").cast("date")).alias("recency_days"),
        F.coalesce(F.col("_freq"), F.lit(0)).cast("bigint").alias("frequency"),
        F.col("_money").alias("monetary"))
    # Keys where "smaller (NULL smallest) is worse".
    base = base.select("*", (-F.col("recency_days")).alias("_rk"),
                       F.col("frequency").alias("_fk"), F.col("monetary").alias("_mk"))
    # The three scores and the row count each read the per-customer measures;
    # storing them once (one row per customer) in the shared checkpoint folder
    # spares three more passes over the sales fact.
    shared_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.select(F.count(F.lit(1))).scalar()
    ranked = count_below(count_below(count_below(base, "_rk", "_br"), "_fk", "_bf"), "_mk", "_bm")
    ranked = ranked.withColumn("_n", n)
    r = F.when(F.col("recency_days").isNull(), F.lit(1)).otherwise(_score("_br", "_n"))
    f = _score("_bf", "_n")
    m = F.when(F.col("monetary").isNull(), F.lit(1)).otherwise(_score("_bm", "_n"))
    out = ranked.select("customer_business_key", "recency_days", "frequency", "monetary",
                        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return out.withColumn("rfm_score", (F.col("r_score") * 100 + F.col("f_score") * 10
                                        + F.col("m_score")).cast("int"))


def loyalty_cohort_revenue(sales: DataFrame, customers: DataFrame,
                           months: int = 6) -> DataFrame:
    """Cohorts by first purchase month with cumulative revenue over months 0 to ``months``.

    Lines are first summed per (customer, month); a customer's cohort is its
    earliest month, and it has exactly one row in that month. Revenue per (cohort,
    month) then accumulates with a running window over at most a few hundred
    months per cohort.
    """
    keys = customers.select(F.col("customer_business_key").alias("customer_id")).distinct()
    dated = sales.where(F.col("order_datetime").isNotNull()).join(keys, "customer_id", "left_semi")
    monthly = dated.groupBy("customer_id", F.trunc(F.col("order_datetime").cast("date"), "month")
                            .alias("month")).agg(F.sum("line_revenue").alias("_rev"))
    # The cohort is found on the small (customer, month) aggregate, and the cohort
    # sizes come from the same rows, so the sales fact is read once.
    per_cust = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    cohort_rev = (per_cust.where(offset <= months)
                  .groupBy("cohort_month", offset.alias("month_offset"))
                  .agg(F.sum("_rev").alias("_rev")))
    sizes = (per_cust.where(F.col("month") == F.col("cohort_month"))
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")))
    grid = sizes.select("cohort_month", "cohort_customers",
                        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month_offset"))
    filled = grid.join(cohort_rev, ["cohort_month", "month_offset"], "left")
    w = (Window.partitionBy("cohort_month").orderBy("month_offset")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(
        "cohort_month", F.col("month_offset").cast("int"),
        F.col("cohort_customers").cast("bigint"),
        F.coalesce(F.sum("_rev").over(w), F.lit(0.0)).alias("cumulative_revenue"))


def segment_lookup_misses(stg_customers: DataFrame, stg_segments: DataFrame) -> DataFrame:
    """Current customers whose segment code matches no live segment, by code."""
    from retail_marts.plans.core import current_customers
    cur = current_customers(stg_customers, ("customer_id", "customer_business_key",
                                            "loyalty_segment", "valid_from"))
    seg = stg_segments.select(F.col("loyalty_segment_id").alias("_seg")).distinct()
    misses = cur.join(seg, cur["loyalty_segment"] == seg["_seg"], "left_anti")
    return misses.groupBy("loyalty_segment").agg(F.count(F.lit(1)).alias("customers"))


# ---------------------------------------------------------------- jobs

def customer_revenue_aggregated_job(spark: SparkSession, location: str) -> DataFrame:
    return customer_revenue_aggregated(core(spark, location).fct_sales())


def customer_rfm_job(spark: SparkSession, location: str) -> DataFrame:
    from retail_marts.operators.quality import check_not_null
    c = core(spark, location)
    dim = c.dim_customers()
    # Scores are per distinct business key (distinct makes the key unique); a
    # NULL key would be scored as a customer, so it stops the job.
    keys = dim.select("customer_business_key").distinct()
    if check_not_null(keys, "customer_business_key").limit(1).count():
        raise ValueError("customer_business_key holds NULL")
    return customer_rfm(c.fct_sales(), dim)


def loyalty_cohort_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    return loyalty_cohort_revenue(c.fct_sales(), c.dim_customers())


def segment_lookup_misses_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    return segment_lookup_misses(c.stg.customers(), c.stg.loyalty_segments())


# ---------------------------------------------------------------- the same in SQL


CUSTOMER_LOYALTY_SQL = with_ctes(CORE_SQL, """
SELECT c.loyalty_segment, c.loyalty_segment_description, c.region,
       count(DISTINCT s.customer_id) AS customer_count,
       count(DISTINCT s.order_number) AS order_count,
       CAST(sum(s.quantity) AS BIGINT) AS total_units, sum(s.line_revenue) AS total_revenue,
       sum(s.line_revenue) / nullif(count(DISTINCT s.order_number), 0) AS avg_basket_value
FROM fct_sales s JOIN dim_customers c ON s.customer_id = c.customer_business_key
GROUP BY 1, 2, 3""")

SEGMENT_REGION_ROLLUP_SQL = with_ctes(CORE_SQL, """
SELECT c.region, count(DISTINCT s.customer_id) AS active_customers,
       count(DISTINCT c.loyalty_segment) AS distinct_segments,
       sum(s.line_revenue) AS total_revenue,
       count(DISTINCT CASE WHEN c.units_purchased >= g.unit_threshold THEN s.customer_id END)
         AS customers_meeting_threshold
FROM fct_sales s JOIN dim_customers c ON s.customer_id = c.customer_business_key
LEFT JOIN dim_loyalty_segments g ON c.loyalty_segment = g.loyalty_segment_id
GROUP BY 1""")

CUSTOMER_REVENUE_SQL = with_ctes(CORE_SQL, """
SELECT customer_id, count(DISTINCT order_number) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units, sum(line_revenue) AS total_revenue,
       min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY 1""")

CUSTOMER_RFM_SQL = with_ctes(CORE_SQL + [
    ("keys", "SELECT DISTINCT customer_business_key FROM dim_customers"),
    ("per", """
SELECT customer_id, max(order_datetime) AS last_at, count(DISTINCT order_number) AS freq,
       sum(line_revenue) AS money
FROM fct_sales WHERE order_datetime < TIMESTAMP '2026-01-02 00:00:00' GROUP BY 1"""),
    ("base", """
SELECT k.customer_business_key,
       CAST(date_diff('day', CAST(p.last_at AS DATE), DATE '2026-01-02') AS INTEGER)
         AS recency_days,
       CAST(coalesce(p.freq, 0) AS BIGINT) AS frequency, p.money AS monetary
FROM keys k LEFT JOIN per p ON k.customer_business_key = p.customer_id"""),
    ("ranked", """
SELECT *, count(*) OVER () AS n,
       rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1 AS br,
       rank() OVER (ORDER BY frequency ASC) - 1 AS bf,
       rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1 AS bm
FROM base"""),
    ("scored", """
SELECT customer_business_key, recency_days, frequency, monetary,
       CASE WHEN recency_days IS NULL THEN 1 ELSE CAST(1 + floor(5 * br / n) AS INTEGER) END
         AS r_score,
       CAST(1 + floor(5 * bf / n) AS INTEGER) AS f_score,
       CASE WHEN monetary IS NULL THEN 1 ELSE CAST(1 + floor(5 * bm / n) AS INTEGER) END
         AS m_score
FROM ranked"""),
], "SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm_score FROM scored")

LOYALTY_COHORT_REVENUE_SQL = with_ctes(CORE_SQL + [
    ("lines", """
SELECT s.customer_id, CAST(date_trunc('month', s.order_datetime) AS DATE) AS month,
       s.line_revenue
FROM fct_sales s
WHERE s.order_datetime IS NOT NULL
  AND s.customer_id IN (SELECT customer_business_key FROM dim_customers)"""),
    ("firsts", "SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY 1"),
    ("grid", """
SELECT cohort_month, CAST(o AS INTEGER) AS month_offset, count(*) AS cohort_customers
FROM firsts, range(0, 7) t(o) GROUP BY 1, 2"""),
], """
SELECT g.cohort_month, g.month_offset, CAST(g.cohort_customers AS BIGINT) AS cohort_customers,
       coalesce((SELECT sum(l.line_revenue) FROM lines l JOIN firsts f USING (customer_id)
                 WHERE f.cohort_month = g.cohort_month
                   AND l.month <= g.cohort_month + to_months(g.month_offset)), 0.0)
         AS cumulative_revenue
FROM grid g""")

SEGMENT_LOOKUP_MISSES_SQL = with_ctes(CORE_SQL, """
SELECT loyalty_segment, count(*) AS customers FROM current_customers c
WHERE NOT EXISTS (SELECT 1 FROM stg_loyalty_segments s
                  WHERE s.loyalty_segment_id = c.loyalty_segment)
GROUP BY 1""")
