"""Operators on small hand-built rows, including the awkward ones."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retail_marts.operators.cleaning import drop_soft_deleted
from retail_marts.operators.contracts import (
    Contract,
    ContractViolation,
    contract_violations,
    enforce_contract,
)
from retail_marts.operators.dedup import latest_per_key
from retail_marts.operators.nested import ITEM_FIELDS, explode_items, explode_json_items

T = dt.datetime


def test_soft_delete_keeps_false_and_null(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, _fivetran_deleted boolean")
    assert sorted(r.id for r in drop_soft_deleted(df).collect()) == [2, 3]


@pytest.mark.parametrize("method", ["aggregate", "window"])
def test_latest_per_key_ties_nulls_and_revival(spark, method):
    rows = [
        ("A", 1, T(2024, 1, 1)), ("A", 2, T(2024, 1, 1)),  # tie: greater id wins
        ("B", 3, None), ("B", 4, T(2023, 1, 1)),            # NULL time loses
        ("C", 5, None),                                     # only a NULL time
    ]
    df = spark.createDataFrame(rows, "k string, id int, t timestamp")
    got = {r.k: r.id for r in latest_per_key(df, ["k"], ["t"], ["id"], method=method).collect()}
    assert got == {"A": 2, "B": 4, "C": 5}
    # Deleting the newest version revives the older one.
    live = df.where(F.col("id") != 2)
    got = {r.k: r.id for r in latest_per_key(live, ["k"], ["t"], ["id"], method=method).collect()}
    assert got["A"] == 1


def _orders(spark):
    schema = ("sales_order_id bigint, ordered_products array<struct<id:string,name:string,"
              "price:double,qty:bigint>>")
    rows = [
        (1, [("P1", "Widget", 10.0, 2), ("P1", "Widget", 10.0, 1)]),  # repeated product
        (2, []), (3, None),                                          # vanish
        (4, [None, ("P2", None, -1.0, 0)]),                          # NULL element, odd values
    ]
    return spark.createDataFrame(rows, schema)


def test_explode_is_not_outer_and_keeps_odd_items(spark):
    out = explode_items(_orders(spark), "ordered_products", ITEM_FIELDS, keep=["sales_order_id"])
    got = sorted(((r.sales_order_id, r.product_id, r.quantity) for r in out.collect()), key=str)
    assert got == sorted([(1, "P1", 1), (1, "P1", 2), (4, None, None), (4, "P2", 0)], key=str)


def test_explode_json_matches_nested(spark):
    nested = _orders(spark)
    as_json = nested.withColumn("ordered_products", F.to_json("ordered_products"))
    junk = spark.createDataFrame([(5, "{not json"), (6, ""), (7, '[{"id": "P9", "price": "2.5", '
                                                            '"qty": "3", "name": "x"}]')],
                                 "sales_order_id bigint, ordered_products string")
    out = explode_json_items(as_json.unionByName(junk), "ordered_products", ITEM_FIELDS,
                             keep=["sales_order_id"])
    ref = explode_items(nested, "ordered_products", ITEM_FIELDS, keep=["sales_order_id"])
    got = sorted((tuple(r) for r in out.where("sales_order_id < 5").collect()), key=str)
    assert got == sorted((tuple(r) for r in ref.collect()), key=str)
    # Quoted numbers still read; malformed or empty text gives no rows.
    extra = [tuple(r) for r in out.where("sales_order_id >= 5").collect()]
    assert extra == [(7, "P9", "x", 2.5, 3)]


CONTRACT = Contract("t", (("id", "bigint"), ("name", "string"), ("amount", "decimal(18,2)")),
                    required=("id",))


def test_contract_violations_each_kind(spark):
    df = spark.createDataFrame([(1, "a", "x"), (None, "b", "y")], "id bigint, amount string, note string")
    got = sorted((r.column_name, r.problem, r.expected, r.rows_affected)
                 for r in contract_violations(df, CONTRACT).collect())
    assert got == [("amount", "wrong_type", "decimal(18,2)", None),
                   ("id", "null_in_required", "bigint", 1),
                   ("name", "missing_column", "string", None),
                   ("note", "extra_column", None, None)]


def test_enforce_contract_stops_before_write(spark, tmp_path):
    bad_type = spark.createDataFrame([(1, "a", "1.00")], "id bigint, name string, amount string")
    with pytest.raises(ContractViolation):
        enforce_contract(bad_type, CONTRACT)
    reordered = spark.sql("select 'a' as name, cast(1.5 as decimal(18,2)) as amount, 1L as id")
    assert enforce_contract(reordered, CONTRACT).columns == ["id", "name", "amount"]
    null_key = spark.sql("select cast(null as bigint) as id, 'a' as name, "
                         "cast(1 as decimal(18,2)) as amount")
    target = str(tmp_path / "t")
    with pytest.raises(Exception, match="NULL in required column id"):
        enforce_contract(null_key, CONTRACT).write.parquet(target)
