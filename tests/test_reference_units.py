"""The two unit cases the upstream models ship, on the same mocked rows."""

import datetime as dt

from retail_marts.plans.core import int_customers_enriched, int_order_items


def test_order_items_explode_and_revenue(spark):
    schema = ("sales_order_id bigint, order_number string, customer_id string, "
              "order_datetime timestamp, ordered_products array<struct<id:string,name:string,"
              "price:double,qty:bigint>>")
    orders = spark.createDataFrame(
        [(1, "ORD-1", "CUST-1", dt.datetime(2025, 1, 1),
          [("P1", "Widget", 10.0, 2), ("P2", "Gadget", 5.0, 3)])], schema)
    got = sorted((r.sales_order_id, r.order_number, r.customer_id, r.product_id, r.product_name,
                  r.unit_price, r.quantity, r.line_revenue)
                 for r in int_order_items(orders).collect())
    assert got == [(1, "ORD-1", "CUST-1", "P1", "Widget", 10.0, 2, 20.0),
                   (1, "ORD-1", "CUST-1", "P2", "Gadget", 5.0, 3, 15.0)]


def test_latest_customer_version_with_segment(spark):
    schema = ("customer_id bigint, customer_business_key string, customer_name string, "
              "loyalty_segment string, region string, state string, city string, "
              "district string, postcode string, units_purchased bigint, valid_from timestamp")
    base = ("CUST-1", None, "GOLD", "West", "CA", "SF", "D1", "94016")
    customers = spark.createDataFrame([
        (100, base[0], "Old Name", *base[2:], 10, dt.datetime(2023, 1, 1)),
        (101, base[0], "New Name", *base[2:], 25, dt.datetime(2024, 6, 1)),
    ], schema)
    segments = spark.createDataFrame([("GOLD", "Gold tier", 20)],
                                     "loyalty_segment_id string, loyalty_segment_description "
                                     "string, unit_threshold bigint")
    rows = int_customers_enriched(customers, segments).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customer_id, r.customer_name, r.units_purchased, r.loyalty_segment_description,
            r.unit_threshold) == (101, "New Name", 25, "Gold tier", 20)
