"""Hand-computed cases of report headers, guards and production writes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import local_wall_clock
from ledgerlake.operators.allocation import fail_when_any
from ledgerlake.plans import accounting
from ledgerlake.plans.time import upsert_time_dimensions
from ledgerlake.sources import sinks


def test_guard_fails_however_its_rows_are_used(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    fine = fail_when_any(rows, rows.filter("n > 5"), "bad rows")
    assert fine.count() == 2 and len(fine.collect()) == 2
    broken = fail_when_any(rows, rows.filter("n > 1"), "bad rows")
    for use in (broken.count, broken.select("s").collect, broken.agg(F.max("n")).collect):
        with pytest.raises(Exception, match="bad rows"):
            use()


def test_fanout_drops_folders_of_values_that_are_gone(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, dashboard string")
    sinks.write_fanout(rows, f"{scratch}/out")
    sinks.write_fanout(rows.filter("n = 1"), f"{scratch}/out")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1, "a")]


def test_written_links_are_distinct(spark, sf_small, scratch):
    accounting.write_silver(spark, sf_small, f"{scratch}/silver", dt.date(2026, 12, 31))
    links = spark.read.parquet(f"{scratch}/silver/linked_txn")
    assert links.count() == links.distinct().count() > 0


def test_upsert_keeps_the_store_when_it_cannot_be_read(spark, sf_small, scratch):
    refs = spark.read.parquet(f"{sf_small}/time_refs.parquet")
    paths = f"{scratch}/users", f"{scratch}/jobcodes"
    upsert_time_dimensions(spark, refs, *paths, f"{scratch}/first")
    users = spark.read.parquet(paths[0]).count()
    upsert_time_dimensions(spark, refs.filter("kind != 'user'"), *paths, f"{scratch}/second")
    assert spark.read.parquet(paths[0]).count() == users > 0
    with open(f"{scratch}/broken", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        upsert_time_dimensions(spark, refs, f"{scratch}/broken", paths[1], f"{scratch}/third")
    assert open(f"{scratch}/broken").read() == "not a table"


def test_wall_clock_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        got = spark.createDataFrame([("2026-03-08T02:30:00-07:00",), ("",)], "t string").select(local_wall_clock("t").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.t for r in got] == [dt.datetime(2026, 3, 8, 2, 30), None]
