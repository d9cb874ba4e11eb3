"""Declared data tests, key audits, freshness and contract checks over the
staged tables, the contracted marts and the consumer marts.

Every check is a lazy DataFrame of failures; reports reduce them to counts
with aggregates, so no failing row is collected on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators.quality import (
    RowCheck,
    SetCheck,
    accepted_range_check,
    accepted_values_check,
    check_accepted_range,
    check_accepted_values,
    check_predicate,
    check_relationships,
    check_unique,
    not_null_check,
    orphan_counts,
    relationships_check,
    run_checks,
    source_freshness,
    unique_check,
)
from retail_marts.plans.core import CORE_SQL, Core, core
from retail_marts.plans.finance import DAILY_REVENUE_SQL_CTE, fct_daily_revenue
from retail_marts.plans.marketing import mart_customer_loyalty, mart_segment_region_rollup
from retail_marts.plans.sqlref import with_ctes
from retail_marts.sources.raw import SOURCE_TABLES, RawTables

#: Accepted B2B order statuses (exact, case-sensitive).
ORDER_STATUSES = ("completed", "pending", "shipped", "cancelled", "returned")
#: Accepted support ticket statuses (exact, case-sensitive).
TICKET_STATUSES = ("open", "pending", "escalated", "closed", "resolved")

#: Freshness limits and evaluation time for the raw sources.
FRESHNESS_WARN_AFTER = dt.timedelta(hours=12)
FRESHNESS_ERROR_AFTER = dt.timedelta(hours=24)
FRESHNESS_AS_OF = dt.datetime(2026, 1, 2)

#: Staged columns declared unique and not NULL.
STAGED_IDS = (("stg_customers", "customer_id"), ("stg_loyalty_segments", "loyalty_segment_id"),
              ("stg_ret_customers", "ret_customer_id"), ("stg_ret_orders", "order_id"),
              ("stg_ret_tickets", "ticket_id"), ("stg_sales_orders", "sales_order_id"))
#: Staged columns declared not NULL, in report order.
STAGED_NOT_NULL = (("stg_customers", "customer_id"),
                   ("stg_loyalty_segments", "loyalty_segment_id"),
                   ("stg_ret_customers", "ret_customer_id"), ("stg_ret_orders", "order_id"),
                   ("stg_ret_orders", "order_status"), ("stg_ret_tickets", "ticket_id"),
                   ("stg_ret_tickets", "ticket_status"),
                   ("stg_sales_orders", "sales_order_id"))


def staged_tables(c: Core) -> dict[str, DataFrame]:
    s = c.stg
    return {"stg_customers": s.customers(), "stg_loyalty_segments": s.loyalty_segments(),
            "stg_ret_customers": s.ret_customers(), "stg_ret_orders": s.ret_orders(),
            "stg_ret_tickets": s.ret_tickets(), "stg_sales_orders": s.sales_orders()}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL ids in staged columns declared unique, value as text."""
    return _union([
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("key_value"), "occurrences")
        for t, c in STAGED_IDS])


def check_not_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every staged column declared not NULL, pass or fail."""
    report = run_checks(tables, [not_null_check(t, c) for t, c in STAGED_NOT_NULL])
    return report.select("table_name", "column_name",
                         F.col("failures").alias("null_rows"), "status")


def check_orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales customer keys with no dimension row: their lines and distinct orders.

    Lines are first counted per (customer, order), so the anti join sees one
    row per order, not per line, and hot keys are combined before the shuffle."""
    per_order = (sales.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_number").agg(F.count(F.lit(1)).alias("_n")))
    orphans = check_relationships(per_order, "customer_id", customers, "customer_business_key")
    return orphans.groupBy("customer_id").agg(
        F.sum("_n").cast("bigint").alias("orphan_lines"),
        F.count_distinct("order_number").alias("orphan_orders"))


def check_orphan_b2b_accounts(accounts: DataFrame, orders: DataFrame,
                              tickets: DataFrame) -> DataFrame:
    """B2B orders and tickets pointing to no live account, per referenced id."""
    parts = []
    for name, child in (("stg_ret_orders", orders), ("stg_ret_tickets", tickets)):
        parts.append(orphan_counts(child, "ret_customer_id", accounts, "ret_customer_id")
                     .select(F.lit(name).alias("table_name"), "ret_customer_id",
                             F.col("_rows").alias("orphan_rows")))
    return _union(parts)


def check_status_values(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Statuses outside the accepted lists, per distinct stored value."""
    parts = []
    for name, df, col, values in (("stg_ret_orders", orders, "order_status", ORDER_STATUSES),
                                  ("stg_ret_tickets", tickets, "ticket_status",
                                   TICKET_STATUSES)):
        parts.append(check_accepted_values(df, col, values).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).alias("value"), "occurrences"))
    return _union(parts)


def check_accepted_ranges(stg_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """B2B orders whose amount is below 0 in the staged table and the fact."""
    return _union([
        check_accepted_range(df, "order_amount", min_value=0).select(
            F.lit(name).alias("table_name"), "order_id", "order_amount")
        for name, df in (("stg_ret_orders", stg_orders), ("fct_orders", orders))])


def negative_amounts_fail():
    return (F.col("unit_price") < 0) | (F.col("quantity") < 0) | (F.col("line_revenue") < 0)


def check_negative_sales_amounts(sales: DataFrame) -> DataFrame:
    """Sales lines with a negative price, quantity or revenue (NULL is no failure)."""
    return check_predicate(sales, negative_amounts_fail(),
                           ["sales_order_line_id", "unit_price", "quantity", "line_revenue"])


def check_duplicate_sales_line_keys(sales: DataFrame) -> DataFrame:
    """Line keys held by more than one row, the distinct orders behind them and
    whether the rows are identical. Rows are first grouped by their whole value
    (combining copies map-side), then by key."""
    cols = list(sales.columns)
    by_value = sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = by_value.groupBy("sales_order_line_id").agg(
        F.sum("_copies").alias("occurrences"),
        F.count_distinct("sales_order_id").alias("distinct_orders"),
        F.count(F.lit(1)).alias("_values"))
    return per_key.where(F.col("occurrences") > 1).select(
        "sales_order_line_id", F.col("occurrences").cast("bigint"), "distinct_orders",
        (F.col("_values") == 1).alias("identical_rows"))


def consumer_mart_tests(loyalty: DataFrame, rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """The declared unique and not-null tests of the marketing and finance marts."""
    tables = {"mart_customer_loyalty": loyalty, "mart_segment_region_rollup": rollup,
              "fct_daily_revenue": daily}
    report = run_checks(
        tables,
        [not_null_check("mart_customer_loyalty", "loyalty_segment"),
         not_null_check("mart_segment_region_rollup", "region"),
         not_null_check("fct_daily_revenue", "order_date")],
        [unique_check("mart_segment_region_rollup", rollup, "region"),
         unique_check("fct_daily_revenue", daily, "order_date")])
    return report.select(F.col("table_name").alias("model"), "column_name", "test_name",
                         "failures", "status")


def primary_key_audit(df: DataFrame, table: str, col: str) -> DataFrame:
    """One row: NULL keys and rows whose non-NULL key repeats."""
    per_key = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col(col).isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                   F.lit(0)).alias("duplicate_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
             F.lit("primary_key").alias("constraint_type"),
             F.col("null_rows").cast("bigint"), F.col("duplicate_rows").cast("bigint"),
             F.lit(0).cast("bigint").alias("orphan_rows"))


def foreign_key_audit(child: DataFrame, table: str, col: str, parent: DataFrame,
                      field: str) -> DataFrame:
    """One row: NULL references and non-NULL references with no parent."""
    keys = parent.select(F.col(field).alias("_p")).distinct()
    per_key = child.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_key.join(keys, per_key[col] == keys["_p"], "left")
    return flagged.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col(col).isNotNull() & F.col("_p").isNull(), F.col("_n"))),
                   F.lit(0)).alias("orphan_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
             F.lit("foreign_key").alias("constraint_type"),
             F.col("null_rows").cast("bigint"), F.lit(0).cast("bigint").alias("duplicate_rows"),
             F.col("orphan_rows").cast("bigint"))


def key_audit(c: Core) -> DataFrame:
    """Violations of the four declared primary keys and the sales-to-customer foreign key."""
    dim = c.dim_customers()
    sales = c.fct_sales()
    return _union([
        primary_key_audit(dim, "dim_customers", "customer_business_key"),
        primary_key_audit(c.dim_loyalty_segments(), "dim_loyalty_segments",
                          "loyalty_segment_id"),
        primary_key_audit(sales, "fct_sales", "sales_order_line_id"),
        primary_key_audit(c.fct_orders(), "fct_orders", "order_id"),
        foreign_key_audit(sales, "fct_sales", "customer_id", dim, "customer_business_key"),
    ])


#: Every declared test: (table, column, test, argument). Relationship tests name
#: their parent as "table.column"; the amounts assertion has no column.
DECLARED_TESTS = (
    [(t, c, "unique", None) for t, c in STAGED_IDS]
    + [(t, c, "not_null", None) for t, c in STAGED_NOT_NULL]
    + [("stg_ret_orders", "order_status", "accepted_values", ORDER_STATUSES),
       ("stg_ret_tickets", "ticket_status", "accepted_values", TICKET_STATUSES),
       ("stg_ret_orders", "order_amount", "accepted_range", 0),
       ("stg_ret_orders", "ret_customer_id", "relationships", "stg_ret_customers.ret_customer_id"),
       ("stg_ret_tickets", "ret_customer_id", "relationships",
        "stg_ret_customers.ret_customer_id"),
       ("dim_customers", "customer_id", "unique", None),
       ("dim_customers", "customer_id", "not_null", None),
       ("dim_customers", "customer_business_key", "unique", None),
       ("dim_customers", "customer_business_key", "not_null", None),
       ("fct_sales", "sales_order_line_id", "unique", None),
       ("fct_sales", "sales_order_line_id", "not_null", None),
       ("fct_sales", "customer_id", "relationships", "dim_customers.customer_business_key"),
       ("fct_sales", "unit_price,quantity,line_revenue", "amounts_not_negative", None),
       ("fct_orders", "order_id", "unique", None),
       ("fct_orders", "order_id", "not_null", None),
       ("fct_orders", "ret_customer_id", "not_null", None),
       ("fct_orders", "ret_customer_id", "relationships", "stg_ret_customers.ret_customer_id"),
       ("fct_orders", "order_amount", "accepted_range", 0),
       ("dim_loyalty_segments", "loyalty_segment_id", "unique", None),
       ("dim_loyalty_segments", "loyalty_segment_id", "not_null", None),
       ("fct_support_tickets", "ticket_id", "unique", None),
       ("fct_support_tickets", "ticket_id", "not_null", None),
       ("fct_support_tickets", "ret_customer_id", "not_null", None),
       ("fct_support_tickets", "ret_customer_id", "relationships",
        "stg_ret_customers.ret_customer_id"),
       ("fct_daily_revenue", "order_date", "unique", None),
       ("fct_daily_revenue", "order_date", "not_null", None),
       ("mart_customer_loyalty", "loyalty_segment", "not_null", None),
       ("mart_segment_region_rollup", "region", "unique", None),
       ("mart_segment_region_rollup", "region", "not_null", None)]
)


def declared_tests(c: Core, marts: dict[str, DataFrame] | None = None
                   ) -> tuple[dict[str, DataFrame], list[RowCheck], list[SetCheck]]:
    """Every declared test of staging, marts and consumer marts, plus the
    negative-amount assertion on the sales fact, as report entries."""
    t = staged_tables(c)
    marts = marts or {}
    t.update({
        "dim_customers": marts.get("dim_customers", c.dim_customers()),
        "dim_loyalty_segments": marts.get("dim_loyalty_segments", c.dim_loyalty_segments()),
        "fct_sales": marts.get("fct_sales", c.fct_sales()),
        "fct_orders": marts.get("fct_orders", c.fct_orders()),
        "fct_support_tickets": marts.get("fct_support_tickets", c.fct_support_tickets()),
    })
    t["fct_daily_revenue"] = marts.get("fct_daily_revenue", fct_daily_revenue(t["fct_sales"]))
    t["mart_customer_loyalty"] = marts.get(
        "mart_customer_loyalty", mart_customer_loyalty(t["fct_sales"], t["dim_customers"]))
    t["mart_segment_region_rollup"] = marts.get(
        "mart_segment_region_rollup",
        mart_segment_region_rollup(t["fct_sales"], t["dim_customers"],
                                   t["dim_loyalty_segments"]))
    row_checks: list[RowCheck] = []
    set_checks: list[SetCheck] = []
    for table, col, test, arg in DECLARED_TESTS:
        if test == "unique":
            set_checks.append(unique_check(table, t[table], col))
        elif test == "not_null":
            row_checks.append(not_null_check(table, col))
        elif test == "accepted_values":
            row_checks.append(accepted_values_check(table, col, arg))
        elif test == "accepted_range":
            row_checks.append(accepted_range_check(table, col, min_value=arg))
        elif test == "relationships":
            parent, field = arg.split(".")
            set_checks.append(relationships_check(table, t[table], col, t[parent], field))
        elif test == "amounts_not_negative":
            row_checks.append(RowCheck(table, col, test, negative_amounts_fail()))
    return t, row_checks, set_checks


def quality_report(c: Core, marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per declared test: table, column, test, failures and status.

    Unique tests count repeated values; relationships count orphan rows; the
    other tests count failing rows.
    """
    return run_checks(*declared_tests(c, marts))


def freshness(raw: RawTables, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Staleness of the six raw sources (soft-deleted rows count as loads)."""
    return source_freshness({t: raw(t) for t in SOURCE_TABLES}, "_fivetran_synced",
                            FRESHNESS_WARN_AFTER, FRESHNESS_ERROR_AFTER, as_of).select(
        "table_name", "max_loaded_at", "age_hours", "status")


# ---------------------------------------------------------------- jobs

def check_unique_ids_job(spark: SparkSession, location: str) -> DataFrame:
    return check_unique_ids(staged_tables(core(spark, location)))


def check_not_null_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return check_not_null_keys(staged_tables(core(spark, location)))


def check_orphan_sales_customers_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    return check_orphan_sales_customers(c.fct_sales(), c.dim_customers())


def check_orphan_b2b_accounts_job(spark: SparkSession, location: str) -> DataFrame:
    s = core(spark, location).stg
    return check_orphan_b2b_accounts(s.ret_customers(), s.ret_orders(), s.ret_tickets())


def check_status_values_job(spark: SparkSession, location: str) -> DataFrame:
    s = core(spark, location).stg
    return check_status_values(s.ret_orders(), s.ret_tickets())


def check_accepted_ranges_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    return check_accepted_ranges(c.stg.ret_orders(), c.fct_orders())


def check_negative_sales_amounts_job(spark: SparkSession, location: str) -> DataFrame:
    return check_negative_sales_amounts(core(spark, location).fct_sales())


def check_duplicate_sales_line_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return check_duplicate_sales_line_keys(core(spark, location).fct_sales())


def consumer_mart_tests_job(spark: SparkSession, location: str) -> DataFrame:
    c = core(spark, location)
    sales, dim = c.fct_sales(), c.dim_customers()
    return consumer_mart_tests(mart_customer_loyalty(sales, dim),
                               mart_segment_region_rollup(sales, dim, c.dim_loyalty_segments()),
                               fct_daily_revenue(sales))


def key_audit_job(spark: SparkSession, location: str) -> DataFrame:
    return key_audit(core(spark, location))


def quality_report_job(spark: SparkSession, location: str) -> DataFrame:
    """The report over freshly built marts: the sales fact and customer dimension
    are written once and every check reads them, instead of each check
    flattening the raw orders again."""
    from retail_marts.session import job_folder
    from retail_marts.sources.sinks import table_sink
    from retail_marts.plans.core import DIM_CUSTOMERS, FCT_SALES
    c = core(spark, location)
    folder = job_folder(spark, "quality_report")
    marts = {"fct_sales": table_sink(c.fct_sales(), f"{folder}/fct_sales", FCT_SALES),
             "dim_customers": table_sink(c.dim_customers(), f"{folder}/dim_customers",
                                         DIM_CUSTOMERS)}
    return quality_report(c, marts)


def source_freshness_job(spark: SparkSession, location: str) -> DataFrame:
    return freshness(RawTables(spark, location))


# ---------------------------------------------------------------- the same in SQL

UNIQUE_IDS_SQL = with_ctes(CORE_SQL, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in STAGED_IDS))

NOT_NULL_KEYS_SQL = with_ctes(CORE_SQL, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_rows, CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' "
    f"ELSE 'fail' END AS status FROM {t}" for t, c in STAGED_NOT_NULL))

ORPHAN_SALES_CUSTOMERS_SQL = with_ctes(CORE_SQL, """
SELECT customer_id, count(*) AS orphan_lines, count(DISTINCT order_number) AS orphan_orders
FROM fct_sales s WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_business_key = s.customer_id)
GROUP BY 1""")

ORPHAN_B2B_ACCOUNTS_SQL = with_ctes(CORE_SQL, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ret_customer_id, count(*) AS orphan_rows FROM {t} x "
    f"WHERE ret_customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_ret_customers a "
    f"WHERE a.ret_customer_id = x.ret_customer_id) GROUP BY 2"
    for t in ("stg_ret_orders", "stg_ret_tickets")))

STATUS_VALUES_SQL = with_ctes(CORE_SQL, f"""
SELECT 'stg_ret_orders' AS table_name, 'order_status' AS column_name, order_status AS value,
       count(*) AS occurrences FROM stg_ret_orders
WHERE order_status IS NOT NULL AND order_status NOT IN {ORDER_STATUSES} GROUP BY 3
UNION ALL
SELECT 'stg_ret_tickets', 'ticket_status', ticket_status, count(*) FROM stg_ret_tickets
WHERE ticket_status IS NOT NULL AND ticket_status NOT IN {TICKET_STATUSES} GROUP BY 3""")

ACCEPTED_RANGES_SQL = with_ctes(CORE_SQL, """
SELECT 'stg_ret_orders' AS table_name, order_id, order_amount FROM stg_ret_orders
WHERE order_amount < 0
UNION ALL
SELECT 'fct_orders', order_id, order_amount FROM fct_orders WHERE order_amount < 0""")

NEGATIVE_SALES_AMOUNTS_SQL = with_ctes(CORE_SQL, """
SELECT sales_order_line_id, unit_price, quantity, line_revenue FROM fct_sales
WHERE unit_price < 0 OR quantity < 0 OR line_revenue < 0""")

DUPLICATE_SALES_LINE_KEYS_SQL = with_ctes(CORE_SQL + [
    ("by_value", "SELECT *, count(*) AS copies FROM fct_sales GROUP BY ALL"),
], """
SELECT sales_order_line_id, CAST(sum(copies) AS BIGINT) AS occurrences,
       count(DISTINCT sales_order_id) AS distinct_orders, count(*) = 1 AS identical_rows
FROM by_value GROUP BY 1 HAVING sum(copies) > 1""")

_MART_SQL = CORE_SQL + [DAILY_REVENUE_SQL_CTE]

CONSUMER_MART_TESTS_SQL = with_ctes(_MART_SQL + [
    ("loyalty", """
SELECT c.loyalty_segment FROM fct_sales s JOIN dim_customers c
  ON s.customer_id = c.customer_business_key
GROUP BY c.loyalty_segment, c.loyalty_segment_description, c.region"""),
    ("rollup", """
SELECT c.region FROM fct_sales s JOIN dim_customers c ON s.customer_id = c.customer_business_key
GROUP BY 1"""),
    ("tests", """
SELECT 'mart_customer_loyalty' AS model, 'loyalty_segment' AS column_name,
       'not_null' AS test_name, count(*) FILTER (WHERE loyalty_segment IS NULL) AS failures
FROM loyalty
UNION ALL SELECT 'mart_segment_region_rollup', 'region', 'not_null',
       count(*) FILTER (WHERE region IS NULL) FROM rollup
UNION ALL SELECT 'fct_daily_revenue', 'order_date', 'not_null',
       count(*) FILTER (WHERE order_date IS NULL) FROM daily_revenue
UNION ALL SELECT 'mart_segment_region_rollup', 'region', 'unique',
       (SELECT count(*) FROM (SELECT region FROM rollup WHERE region IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_daily_revenue', 'order_date', 'unique',
       (SELECT count(*) FROM (SELECT order_date FROM daily_revenue WHERE order_date IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))"""),
], """
SELECT model, column_name, test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM tests""")


def _pk_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, 'primary_key' AS constraint_type,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
         AS duplicate_rows,
       CAST(0 AS BIGINT) AS orphan_rows
FROM (SELECT {col} AS k, count(*) AS n FROM {table} GROUP BY 1)"""


KEY_AUDIT_SQL = with_ctes(CORE_SQL, "\nUNION ALL\n".join([
    _pk_sql("dim_customers", "customer_business_key"),
    _pk_sql("dim_loyalty_segments", "loyalty_segment_id"),
    _pk_sql("fct_sales", "sales_order_line_id"),
    _pk_sql("fct_orders", "order_id"),
    """
SELECT 'fct_sales', 'customer_id', 'foreign_key',
       count(*) FILTER (WHERE customer_id IS NULL), CAST(0 AS BIGINT),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
                        (SELECT customer_business_key FROM dim_customers
                         WHERE customer_business_key IS NOT NULL))
FROM fct_sales"""]))

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(max(_fivetran_synced) AS TIMESTAMP) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-02 00:00:00' - CAST(max(_fivetran_synced) AS TIMESTAMP))
         / 3600e6 AS age_hours,
       CASE WHEN max(_fivetran_synced) IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-02 00:00:00'
                          - CAST(max(_fivetran_synced) AS TIMESTAMP)) / 3600e6 <= 12 THEN 'pass'
            WHEN epoch_us(TIMESTAMP '2026-01-02 00:00:00'
                          - CAST(max(_fivetran_synced) AS TIMESTAMP)) / 3600e6 <= 24 THEN 'warn'
            ELSE 'error' END AS status
FROM {t}""" for t in SOURCE_TABLES)


def _test_sql(table: str, col: str, test: str, arg) -> str:
    if test == "unique":
        n = (f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
             f"GROUP BY 1 HAVING count(*) > 1))")
    elif test == "not_null":
        n = f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"
    elif test == "accepted_values":
        n = f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN {arg})"
    elif test == "accepted_range":
        n = f"(SELECT count(*) FROM {table} WHERE {col} < {arg})"
    elif test == "relationships":
        parent, field = arg.split(".")
        n = (f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
             f"(SELECT {field} FROM {parent} WHERE {field} IS NOT NULL))")
    else:
        n = (f"(SELECT count(*) FROM {table} WHERE unit_price < 0 OR quantity < 0 "
             f"OR line_revenue < 0)")
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{test}' AS test_name, "
            f"CAST({n} AS BIGINT) AS failures")


QUALITY_REPORT_SQL = with_ctes(_MART_SQL + [
    ("tests", "\nUNION ALL\n".join(_test_sql(*spec) for spec in DECLARED_TESTS)),
], """
SELECT table_name, column_name, test_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM tests""")
