"""Column functions: time parsing, keys, flags, ratios and time grains."""

import datetime as dt

from pyspark.sql import functions as F

from retail_marts.functions import (
    classify_time_text,
    non_blank_flag,
    normalize_timestamp,
    not_in_flag,
    safe_ratio,
    status_flag,
    surrogate_key,
    time_grain,
)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


def test_normalize_timestamp_forms(spark):
    cases = {
        "1564627663": dt.datetime(2019, 8, 1, 2, 47, 43),
        "2024-03-01T10:00:00+02:00": dt.datetime(2024, 3, 1, 8, 0, 0),
        "2024-03-01 10:00:00": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-03-01T10:00:00": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-03-01": dt.datetime(2024, 3, 1),
        "2024-03-01T10:00:00.5-05:00": dt.datetime(2024, 3, 1, 15, 0, 0, 500000),
        "junk": None, "n/a": None, "": None, "TBD": None, "31/12/2024 10:00": None,
        "1564627663.5": None, None: None,
        # Digits only are always epoch seconds, even four of them.
        "2024": dt.datetime(1970, 1, 1, 0, 33, 44),
    }
    for text, want in cases.items():
        assert _one(spark, text, normalize_timestamp) == want, text


def test_millisecond_epoch_lands_far_in_the_future(spark):
    df = spark.createDataFrame([("1564627663000",)], "v string")
    year = df.select(F.year(normalize_timestamp("v"))).first()[0]
    assert year > 50000
    ms = df.select(F.year(normalize_timestamp("v", epoch_unit="ms"))).first()[0]
    assert ms == 2019


def test_time_text_forms(spark):
    cases = {None: "null", "1704717379": "digits_10", "1762756576793": "digits_long",
             "2024-01-24T19:25:17+02:00": "iso_offset", "2024-01-24 19:25:17-05:00": "iso_offset",
             "2024-03-24T01:47:04": "iso_t", "2024-01-06 23:07:46": "iso_space",
             "TBD": "other", "": "other", "2024-01-06": "other"}
    for text, want in cases.items():
        assert _one(spark, text, classify_time_text) == want, text


def test_surrogate_key_null_token_and_md5(spark):
    import hashlib
    df = spark.createDataFrame([("SO-1", "P1"), (None, "P1"), ("SO-1", None)], "o string, p string")
    got = [r[0] for r in df.select(surrogate_key("o", "p")).collect()]
    want = [hashlib.md5(s.encode()).hexdigest() for s in
            ("SO-1-P1", "_surrogate_key_null_-P1", "SO-1-_surrogate_key_null_")]
    assert got == want


def test_status_flags_lower_case_but_do_not_trim(spark):
    df = spark.createDataFrame([("CANCELLED",), ("cancelled ",), (None,), ("returned",)], "s string")
    got = [r[0] for r in df.select(status_flag("s", "cancelled")).collect()]
    assert got == [True, False, False, False]


def test_reason_counts_tab_but_not_spaces(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t",), ("late",)], "s string")
    got = [r[0] for r in df.select(non_blank_flag("s")).collect()]
    assert got == [False, False, False, True, True]


def test_open_flag_treats_null_and_unknown_as_open(spark):
    df = spark.createDataFrame([("closed",), ("RESOLVED",), ("closed ",), (None,), ("open",)],
                               "s string")
    got = [r[0] for r in df.select(not_in_flag("s", ["closed", "resolved"])).collect()]
    assert got == [False, False, True, True, True]


def test_safe_ratio_null_on_zero(spark):
    df = spark.createDataFrame([(10.0, 4), (10.0, 0), (None, 2)], "n double, d bigint")
    assert [r[0] for r in df.select(safe_ratio("n", "d")).collect()] == [2.5, None, None]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 5, 23, 0),), (dt.datetime(2025, 1, 6, 1),)],
                               "t timestamp")
    got = [r[0] for r in df.select(time_grain("t", "week")).collect()]
    assert got == [dt.date(2024, 12, 30), dt.date(2025, 1, 6)]
