"""Finance marts and B2B analyses: daily revenue, the B2B order mart, account
summaries, margins and the support backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.functions.columns import date_bucket, safe_ratio
from retail_marts.operators.aggregates import group_sum_count
from retail_marts.operators.cleaning import drop_soft_deleted
from retail_marts.operators.dedup import latest_per_key
from retail_marts.plans.core import CORE_SQL, core
from retail_marts.plans.sqlref import with_ctes
from retail_marts.sources.raw import source_scan

DAILY_REVENUE_COLUMNS = ("order_date", "order_count", "total_units", "total_revenue",
                         "avg_order_value")


def daily_revenue(sales_with_date: DataFrame) -> DataFrame:
    """Aggregate lines that already carry ``order_date`` into daily revenue rows."""
    out = sales_with_date.groupBy("order_date").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("line_revenue").alias("total_revenue"))
    return out.withColumn("avg_order_value", safe_ratio("total_revenue", "order_count")) \
        .select(*DAILY_REVENUE_COLUMNS)


def with_order_date(sales: DataFrame) -> DataFrame:
    """Sales lines plus ``order_date``, the UTC date of ``order_datetime`` (NULL kept)."""
    return sales.withColumn("order_date", date_bucket("order_datetime"))


def fct_daily_revenue(sales: DataFrame) -> DataFrame:
    """Per order date over all lines, unknown customers included; NULL times form
    the NULL date. Distinct orders, units, revenue and average order value."""
    return daily_revenue(with_order_date(sales))


def mart_b2b_orders(orders: DataFrame, also_sum: tuple[str, ...] = ()) -> DataFrame:
    """By order date and raw status text: counts, gross and net booked amounts
    (cancelled and returned orders add 0 to net), cancellations and returns.
    The amounts in ``also_sum`` are summed too, under their own names."""
    excluded = F.col("is_cancelled") | F.col("is_returned")
    flagged = orders.select(
        date_bucket("created_at").alias("order_date"), "order_status", "order_amount",
        F.when(~excluded, F.col("order_amount")).otherwise(F.lit(0)).alias("_net"),
        F.col("is_cancelled").cast("int").alias("_c"), F.col("is_returned").cast("int").alias("_r"),
        *also_sum)
    out = group_sum_count(flagged, ["order_date", "order_status"],
                          {"gross_amount": "order_amount", "_net": "_net",
                           "cancelled_orders": "_c", "returned_orders": "_r",
                           **{c: c for c in also_sum}},
                          count_as="order_count")
    return out.select("order_date", "order_status", "order_count", "gross_amount",
                      F.col("_net").cast("decimal(28,2)").alias("net_booked_amount"),
                      F.col("cancelled_orders").cast("bigint"),
                      F.col("returned_orders").cast("bigint"),
                      *(F.col(c).cast("decimal(28,2)") for c in also_sum))


def b2b_gross_margin(orders: DataFrame, costs: DataFrame, warn_low: float = 0.0,
                     warn_high: float = 100.0) -> DataFrame:
    """The B2B order mart plus ``costed_amount`` and ``cost_of_goods``, the amounts and
    costs of its booked orders for which both are known, ``gross_margin_pct``, the share
    of that amount left after costs, and ``margin_warning`` when it is outside
    ``[warn_low, warn_high]``.

    Cancelled and returned orders have no margin, nor have orders without a cost; where a
    group has no other orders the percentage is NULL and doesn't warn. ``costs`` are raw
    rows; of several for one order the newest counts.
    """
    known = latest_per_key(drop_soft_deleted(costs).select("order_id", "_fivetran_synced", "cost_of_goods"),
                           ["order_id"], ["_fivetran_synced"], ["cost_of_goods"])
    booked = (~(F.col("is_cancelled") | F.col("is_returned")) & F.col("order_amount").isNotNull()
              & F.col("cost_of_goods").isNotNull())
    costed = (orders.join(known.select("order_id", "cost_of_goods"), "order_id", "left")
              .withColumn("costed_amount", F.when(booked, F.col("order_amount")))
              .withColumn("cost_of_goods", F.when(booked, F.col("cost_of_goods"))))
    out = mart_b2b_orders(costed, also_sum=("costed_amount", "cost_of_goods"))
    margin = out.withColumn("_margin", F.col("costed_amount") - F.col("cost_of_goods"))
    pct = safe_ratio("_margin", "costed_amount") * F.lit(100.0)
    return margin.withColumn("gross_margin_pct", pct).drop("_margin").withColumn("margin_warning", F.coalesce(
        (F.col("gross_margin_pct") < warn_low) | (F.col("gross_margin_pct") > warn_high),
        F.lit(False)))


def b2b_account_summary(accounts: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per staged account with order volume, booked amounts and ticket load.

    Orders and tickets are aggregated per account before the joins, so each
    join sees one row per account.
    """
    excluded = F.col("is_cancelled") | F.col("is_returned")
    per_order = orders.groupBy("ret_customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").alias("gross_amount"),
        F.sum(F.when(~excluded, F.col("order_amount")).when(
            F.col("order_amount").isNotNull(), F.lit(0))).cast("decimal(28,2)").alias(
            "net_booked_amount"),
        F.max("created_at").alias("last_order_at"))
    per_ticket = tickets.groupBy("ret_customer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("is_open")).alias("open_ticket_count"))
    acc = accounts.select("ret_customer_id", "company_name")
    out = acc.join(per_order, "ret_customer_id", "left").join(per_ticket, "ret_customer_id", "left")
    return out.select(
        "ret_customer_id", "company_name",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.col("gross_amount").cast("decimal(28,2)"), "net_booked_amount", "last_order_at",
        F.coalesce("ticket_count", F.lit(0)).cast("bigint").alias("ticket_count"),
        F.coalesce("open_ticket_count", F.lit(0)).cast("bigint").alias("open_ticket_count"))


def open_tickets_by_issue_type(tickets: DataFrame) -> DataFrame:
    """Per issue type: all tickets, open tickets and the open share."""
    out = tickets.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("is_open")).alias("open_tickets"))
    return out.withColumn("open_share", safe_ratio("open_tickets", "total_tickets"))


#: Evaluation day and window length of the account health view.
HEALTH_AS_OF = dt.datetime(2026, 1, 2)
HEALTH_WINDOW_DAYS = 90


def b2b_account_health(accounts: DataFrame, orders: DataFrame, tickets: DataFrame,
                       as_of=HEALTH_AS_OF, days: int = HEALTH_WINDOW_DAYS,
                       backlog: int = 3) -> DataFrame:
    """Per staged account: orders and cancellations or returns in the last
    ``days`` before ``as_of`` and in the ``days`` before that, the two rates, the
    open ticket backlog, and ``at_risk`` when the rate rose with at least two
    cancellations or returns in the recent window, or the backlog reaches
    ``backlog``. Orders and tickets are aggregated per account before the joins.
    """
    end = utc_instant(as_of)
    mid = utc_instant(as_of - dt.timedelta(days=days))
    start = utc_instant(as_of - dt.timedelta(days=2 * days))
    t = F.col("created_at")
    recent = (t >= mid) & (t < end)
    prior = (t >= start) & (t < mid)
    lost = F.col("is_cancelled") | F.col("is_returned")
    per_order = orders.groupBy("ret_customer_id").agg(
        F.count_if(recent).alias("recent_orders"),
        F.count_if(recent & lost).alias("recent_lost"),
        F.count_if(prior).alias("prior_orders"),
        F.count_if(prior & lost).alias("prior_lost"))
    per_ticket = tickets.groupBy("ret_customer_id").agg(
        F.count_if(F.col("is_open")).alias("open_tickets"))
    out = (accounts.select("ret_customer_id", "company_name")
           .join(per_order, "ret_customer_id", "left").join(per_ticket, "ret_customer_id", "left"))
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "ret_customer_id", "company_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("recent_orders", "recent_lost", "prior_orders", "prior_lost", "open_tickets")])
    out = out.withColumn("recent_lost_rate", safe_ratio("recent_lost", "recent_orders")) \
        .withColumn("prior_lost_rate", safe_ratio("prior_lost", "prior_orders"))
    rising = F.coalesce(F.col("recent_lost_rate") > F.coalesce(F.col("prior_lost_rate"),
                                                               F.lit(0.0)), F.lit(False))
    return out.withColumn("at_risk", (rising & (F.col("recent_lost") >= 2))
                          | (F.col("open_tickets") >= backlog))


# ---------------------------------------------------------------- jobs

def b2b_gross_margin_job(spark: SparkSession, location: str) -> DataFrame:
    return b2b_gross_margin(core(spark, location).fct_orders(),
                            source_scan(spark, location, "ret_order_costs"))


def b2b_account_summary_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    return b2b_account_summary(c.stg.ret_customers(), c.fct_orders(), c.fct_support_tickets())


def b2b_account_health_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    return b2b_account_health(c.stg.ret_customers(), c.fct_orders(), c.fct_support_tickets())


def open_tickets_by_issue_type_job(spark: SparkSession, location: str) -> DataFrame:
    return open_tickets_by_issue_type(core(spark, location).fct_support_tickets())


# ---------------------------------------------------------------- the same in SQL


DAILY_REVENUE_SQL_CTE = ("daily_revenue", """
SELECT CAST(order_datetime AS DATE) AS order_date,
       count(DISTINCT order_number) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units, sum(line_revenue) AS total_revenue,
       sum(line_revenue) / nullif(count(DISTINCT order_number), 0) AS avg_order_value
FROM fct_sales GROUP BY 1""")

DAILY_REVENUE_SQL = with_ctes(CORE_SQL + [DAILY_REVENUE_SQL_CTE], "SELECT * FROM daily_revenue")

B2B_ORDERS_SQL = with_ctes(CORE_SQL, """
SELECT CAST(created_at AS DATE) AS order_date, order_status, count(*) AS order_count,
       CAST(sum(order_amount) AS DECIMAL(28,2)) AS gross_amount,
       CAST(sum(CASE WHEN NOT (is_cancelled OR is_returned) THEN order_amount ELSE 0 END)
            AS DECIMAL(28,2)) AS net_booked_amount,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_orders,
       count(*) FILTER (WHERE is_returned) AS returned_orders
FROM fct_orders GROUP BY 1, 2""")

B2B_ACCOUNT_SUMMARY_SQL = with_ctes(CORE_SQL + [
    ("o", """
SELECT ret_customer_id, count(*) AS order_count, sum(order_amount) AS gross_amount,
       sum(CASE WHEN NOT (is_cancelled OR is_returned) THEN order_amount
                WHEN order_amount IS NOT NULL THEN 0 END) AS net_booked_amount,
       max(created_at) AS last_order_at
FROM fct_orders GROUP BY 1"""),
    ("t", """
SELECT ret_customer_id, count(*) AS ticket_count,
       count(*) FILTER (WHERE is_open) AS open_ticket_count
FROM fct_support_tickets GROUP BY 1"""),
], """
SELECT a.ret_customer_id, a.company_name, CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count,
       CAST(o.gross_amount AS DECIMAL(28,2)) AS gross_amount,
       CAST(o.net_booked_amount AS DECIMAL(28,2)) AS net_booked_amount, o.last_order_at,
       CAST(coalesce(t.ticket_count, 0) AS BIGINT) AS ticket_count,
       CAST(coalesce(t.open_ticket_count, 0) AS BIGINT) AS open_ticket_count
FROM stg_ret_customers a LEFT JOIN o USING (ret_customer_id) LEFT JOIN t USING (ret_customer_id)""")

OPEN_TICKETS_BY_ISSUE_TYPE_SQL = with_ctes(CORE_SQL, """
SELECT issue_type, count(*) AS total_tickets, count(*) FILTER (WHERE is_open) AS open_tickets,
       CAST(count(*) FILTER (WHERE is_open) AS DOUBLE) / count(*) AS open_share
FROM fct_support_tickets GROUP BY 1""")

B2B_GROSS_MARGIN_SQL = with_ctes(CORE_SQL + [
    ("known", """
SELECT order_id, cost_of_goods FROM ret_order_costs WHERE _fivetran_deleted IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC NULLS LAST,
                           cost_of_goods DESC NULLS LAST) = 1"""),
    ("costed", """
SELECT o.*, k.cost_of_goods, NOT (is_cancelled OR is_returned) AS is_booked
FROM fct_orders o LEFT JOIN known k USING (order_id)"""),
    ("mart", """
SELECT CAST(created_at AS DATE) AS order_date, order_status, count(*) AS order_count,
       CAST(sum(order_amount) AS DECIMAL(28,2)) AS gross_amount,
       CAST(sum(CASE WHEN is_booked THEN order_amount ELSE 0 END) AS DECIMAL(28,2)) AS net_booked_amount,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_orders,
       count(*) FILTER (WHERE is_returned) AS returned_orders,
       CAST(sum(order_amount) FILTER (WHERE is_booked AND cost_of_goods IS NOT NULL) AS DECIMAL(28,2))
         AS costed_amount,
       CAST(sum(cost_of_goods) FILTER (WHERE is_booked AND order_amount IS NOT NULL) AS DECIMAL(28,2))
         AS cost_of_goods
FROM costed GROUP BY 1, 2"""),
    ("margins", """
SELECT *, CAST(costed_amount - cost_of_goods AS DOUBLE) / nullif(CAST(costed_amount AS DOUBLE), 0) * 100.0
         AS gross_margin_pct
FROM mart""")], """
SELECT *, coalesce(gross_margin_pct NOT BETWEEN 0 AND 100, false) AS margin_warning FROM margins""")

B2B_ACCOUNT_HEALTH_SQL = with_ctes(CORE_SQL + [
    ("o", """
SELECT ret_customer_id,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-10-04' AND created_at < TIMESTAMP '2026-01-02') AS recent_orders,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-10-04' AND created_at < TIMESTAMP '2026-01-02'
                          AND (is_cancelled OR is_returned)) AS recent_lost,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-06' AND created_at < TIMESTAMP '2025-10-04') AS prior_orders,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-07-06' AND created_at < TIMESTAMP '2025-10-04'
                          AND (is_cancelled OR is_returned)) AS prior_lost
FROM fct_orders GROUP BY 1"""),
    ("t", "SELECT ret_customer_id, count(*) FILTER (WHERE is_open) AS open_tickets "
          "FROM fct_support_tickets GROUP BY 1"),
    ("h", """
SELECT a.ret_customer_id, a.company_name,
       coalesce(o.recent_orders, 0) AS recent_orders, coalesce(o.recent_lost, 0) AS recent_lost,
       coalesce(o.prior_orders, 0) AS prior_orders, coalesce(o.prior_lost, 0) AS prior_lost,
       coalesce(t.open_tickets, 0) AS open_tickets
FROM stg_ret_customers a LEFT JOIN o USING (ret_customer_id) LEFT JOIN t USING (ret_customer_id)"""),
], """
SELECT *, CAST(recent_lost AS DOUBLE) / nullif(recent_orders, 0) AS recent_lost_rate,
       CAST(prior_lost AS DOUBLE) / nullif(prior_orders, 0) AS prior_lost_rate,
       (coalesce(CAST(recent_lost AS DOUBLE) / nullif(recent_orders, 0)
                 > coalesce(CAST(prior_lost AS DOUBLE) / nullif(prior_orders, 0), 0.0), false)
        AND recent_lost >= 2) OR open_tickets >= 3 AS at_risk
FROM h""")
