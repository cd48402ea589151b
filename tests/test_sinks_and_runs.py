"""Writers and production runs: snapshots replace only their own date, extracts land one
folder per dashboard, upserts keep old-only rows, week refresh touches only its weeks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake.operators import timesheets
from ledgerlake.plans import finance
from ledgerlake.sources import sinks


def test_snapshot_rerun_replaces_own_date(spark, scratch):
    path = f"{scratch}/snap"
    a = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_snapshot(a, path, dt.date(2026, 1, 1))
    sinks.write_snapshot(a, path, dt.date(2026, 2, 1))
    sinks.write_snapshot(a.where("x = 1"), path, dt.date(2026, 2, 1))
    got = sorted((str(r.snapshot), r.x) for r in spark.read.parquet(path).collect())
    assert got == [("2026-01-01", 1), ("2026-01-01", 2), ("2026-02-01", 1)]


def test_upsert_and_week_replace(spark):
    store = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    assert sorted(map(tuple, timesheets.upsert(store, batch, ["k"]).collect())) == [("a", 1), ("b", 2), ("c", 2)]
    weeks = spark.createDataFrame([(dt.date(2026, 1, 5), "x"), (dt.date(2026, 1, 12), "y")], "weekof date, v string")
    newer = spark.createDataFrame([(dt.date(2026, 1, 12), "z")], "weekof date, v string")
    got = sorted(map(tuple, timesheets.replace_weeks(weeks, newer).collect()))
    assert got == [(dt.date(2026, 1, 5), "x"), (dt.date(2026, 1, 12), "z")]
    empty = newer.where("false")
    assert timesheets.replace_weeks(weeks, empty).count() == 2


def test_finance_run_writes_dashboards(spark, sf_small, scratch):
    out = f"{scratch}/gold"
    finance.write_finance(spark, sf_small, out)
    folders = sorted(os.listdir(f"{out}/dashboards/gold_pl"))
    assert [f for f in folders if f.startswith("dashboard=")] == \
        sorted(f"dashboard={d}" for d in ("Cattle", "Grain", "Produce", "Seed"))
    gold = spark.read.parquet(f"{out}/gold_pl")
    extracts = spark.read.parquet(f"{out}/dashboards/gold_pl")
    cattle = gold.where(F.col("Pillar").contains("Cattle")).count()
    assert extracts.where(F.col("dashboard") == "Cattle").count() == cattle
    assert extracts.where(F.col("Pillar").isin("Missing", "Unclassified")).count() == 0
