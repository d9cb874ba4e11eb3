"""Source freshness: statuses against the limits, and the run-failing gate."""

import datetime as dt

import pytest

from retail_marts.operators.quality import StaleSource, raise_on_stale, source_freshness
from retail_marts.plans.checks import freshness
from retail_marts.sources.raw import RawTables


def test_limits_and_empty_source(spark):
    as_of = dt.datetime(2025, 1, 2)

    def make(hours):
        return spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)],
                                     "_fivetran_synced timestamp")

    sources = {"fresh": make(1), "edge": make(12), "warn": make(13), "day": make(24),
               "old": make(30), "empty": make(1).limit(0)}
    out = {r.table_name: (r.age_hours, r.status) for r in source_freshness(
        sources, "_fivetran_synced", dt.timedelta(hours=12), dt.timedelta(hours=24),
        as_of).collect()}
    assert out == {"fresh": (1.0, "pass"), "edge": (12.0, "pass"), "warn": (13.0, "warn"),
                   "day": (24.0, "warn"), "old": (30.0, "error"), "empty": (None, "error")}
    with pytest.raises(StaleSource):
        raise_on_stale(source_freshness(sources, "_fivetran_synced", dt.timedelta(hours=12),
                                        dt.timedelta(hours=24), as_of))


def test_gate_fails_the_run_on_the_tables(spark, sf001):
    report = freshness(RawTables(spark, sf001))
    statuses = {r.table_name: r.status for r in report.collect()}
    assert len(statuses) == 6
    if "error" in statuses.values():
        with pytest.raises(StaleSource):
            raise_on_stale(report)
    else:
        raise_on_stale(report)
