"""Semantic edge cases of the marts on small hand-made rows."""

import datetime as dt

from retail_marts.plans.core import DIM_CUSTOMERS, dim_customers, int_customers_enriched
from retail_marts.plans.marketing import mart_customer_loyalty, mart_segment_region_rollup

SALES = ("sales_order_line_id string, sales_order_id bigint, order_number string, "
         "customer_id string, product_id string, product_name string, order_datetime timestamp, "
         "unit_price double, quantity bigint, line_revenue double")
T0 = dt.datetime(2025, 1, 1, 12)


def _dims(spark):
    customers = spark.createDataFrame([
        # (row id, business key, name, segment, region, state, city, district, postcode, units, from)
        (1, "C1", "Ann", "GOLD", "North", "N1", "X", None, None, 30, T0),
        (2, "C2", "Bob", "UNKNOWN", "South", "S1", "Y", None, None, 500, T0),
        (3, "C3", "Cy", "SILVER", "North", "N1", "Z", None, None, 5, T0),
    ], "customer_id bigint, customer_business_key string, customer_name string, "
       "loyalty_segment string, region string, state string, city string, district string, "
       "postcode string, units_purchased bigint, valid_from timestamp")
    segments = spark.createDataFrame([
        ("GOLD", "Gold, old", 20), ("GOLD", "Gold, new", 40), ("SILVER", "Silver", 1)],
        "loyalty_segment_id string, loyalty_segment_description string, unit_threshold bigint")
    return customers, segments


def _sales(spark):
    return spark.createDataFrame([
        ("k1", 10, "SO-1", "C1", "P1", "p", T0, 10.0, 1, 10.0),
        ("k2", 11, "SO-2", "C2", "P1", "p", T0, 20.0, 1, 20.0),
        ("k3", 12, "SO-3", "c1", "P1", "p", T0, 5.0, 1, 5.0),      # re-cased key: orphan
        ("k4", 13, None, "C3", "P1", "p", T0, 7.0, 1, 7.0),        # order number NULL
        ("k5", 14, "SO-5", None, "P1", "p", None, 3.0, 1, 3.0),    # no customer, no time
    ], SALES)


def test_segment_twice_doubles_customer_rows_and_dimension_keeps_row_ids(spark):
    customers, segments = _dims(spark)
    dim = dim_customers(int_customers_enriched(customers, segments))
    assert dim.columns == DIM_CUSTOMERS.names
    rows = sorted((r.customer_id, r.customer_business_key, r.unit_threshold) for r in
                  dim.where("customer_business_key = 'C1'").collect())
    # customer_id is the bigint row id here; the business key is the string.
    assert rows == [(1, "C1", 20), (1, "C1", 40)]


def test_ratio_is_null_when_a_group_has_no_order_numbers(spark):
    customers, segments = _dims(spark)
    dim = dim_customers(int_customers_enriched(customers, segments))
    silver = mart_customer_loyalty(_sales(spark), dim).where("loyalty_segment = 'SILVER'").first()
    assert silver.order_count == 0 and silver.avg_basket_value is None
    assert silver.total_revenue == 7.0


def test_threshold_counts_buyers_with_a_known_threshold(spark):
    customers, segments = _dims(spark)
    dim = dim_customers(int_customers_enriched(customers, segments))
    seg = segments
    out = {r.region: r for r in mart_segment_region_rollup(_sales(spark), dim, seg).collect()}
    # North: C1 has 30 units, meets 20 (one GOLD row) though not 40; C3 meets SILVER's 1.
    assert out["North"].customers_meeting_threshold == 2
    # South: C2's segment is unknown, so its threshold is NULL and it never qualifies.
    assert out["South"].customers_meeting_threshold == 0
    assert out["North"].active_customers == 2 and out["North"].distinct_segments == 2
