"""Stored tables after a job was stopped half way."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from retail_marts.functions.timestamps import utc_instant
from retail_marts.plans.staging import typed_payload
from retail_marts.session import job_folder
from retail_marts.sources.sinks import table_sink


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(str, df.select(*[F.col(c).cast("string") for c in df.columns]).collect()))


def test_a_failed_rebuild_keeps_the_old_table(spark):
    path = job_folder(spark, "rebuilt")
    table_sink(spark.range(3), path)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("broken")).cast("long"))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        table_sink(broken, path)
    assert spark.read.parquet(path).count() == 3
    assert table_sink(spark.range(5), path).count() == 5


def test_instants_do_not_follow_the_process_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        wanted = 1767312000
        for value in (dt.datetime(2026, 1, 2), dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)):
            assert spark.range(1).select(F.unix_seconds(utc_instant(value))).first()[0] == wanted
    finally:
        monkeypatch.undo()
        time.tzset()


def test_quoted_numbers_in_json_payloads_keep_their_values(spark):
    raw = spark.createDataFrame([('[{"id":"p","name":"n","price":"2.5","qty":"3"}]',)], "ordered_products string")
    item = raw.select(typed_payload(raw).alias("items")).first().items[0]
    assert (item.price, item.qty) == (2.5, 3)
