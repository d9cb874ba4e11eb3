"""B2B gross margin on orders with known answers."""

from retail_marts.plans.finance import b2b_gross_margin


def test_margin_counts_booked_orders_with_a_known_cost(spark):
    orders = spark.sql("""
        SELECT order_id, CAST(amount AS DECIMAL(18,2)) AS order_amount, status AS order_status,
               TIMESTAMP '2025-03-01 10:00:00' AS created_at, status = 'cancelled' AS is_cancelled,
               false AS is_returned
        FROM VALUES (1, 100, 'completed'), (2, 300, 'completed'), (3, 999, 'completed'), (4, 50, 'cancelled'),
                    (5, 10, 'shipped'), (6, NULL, 'completed') AS t(order_id, amount, status)""")
    costs = spark.sql("""
        SELECT order_id, CAST(cost AS DECIMAL(18,2)) AS cost_of_goods, CAST(synced AS TIMESTAMP) AS _fivetran_synced,
               deleted AS _fivetran_deleted
        FROM VALUES (1, 90, '2025-03-01', false), (1, 60, '2025-03-02', NULL), (2, 40, '2025-03-01', false),
                    (3, 5, '2025-03-01', true), (4, 10, '2025-03-01', false), (5, 25, '2025-03-01', false),
                    (6, 7, '2025-03-01', false), (77, 1, '2025-03-01', false) AS t(order_id, cost, synced, deleted)""")
    got = {r.order_status: r for r in b2b_gross_margin(orders, costs).collect()}
    assert (got["completed"].gross_margin_pct, got["completed"].margin_warning) == (75.0, False)
    assert (got["completed"].order_count, got["completed"].gross_amount) == (4, 1399)
    assert (got["cancelled"].gross_margin_pct, got["cancelled"].margin_warning) == (None, False)
    assert (got["shipped"].gross_margin_pct, got["shipped"].margin_warning) == (-150.0, True)
