"""Keep-latest streams: out-of-order arrival, restart from the checkpoint, equality with
the batch jobs over the whole table."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.plans import accounting, finance, time as time_jobs
from ledgerlake.sources.rules import load_rules
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs
from ledgerlake.streaming.latest import compact


def _land_in_parts(df, bucket, scratch, name, parts):
    """Write ``df`` as one file per bucket value; return the files, first bucket first."""
    files = []
    for i, value in enumerate(parts):
        out = f"{scratch}/{name}-staging-{i}"
        df.where(bucket == value).coalesce(1).write.parquet(out)
        files += sorted(glob.glob(f"{out}/*.parquet"))
    return files


def _drop(files, landing, start, stop):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[start:stop], start):
        shutil.copy(f, f"{landing}/part-{i:03d}.parquet")


def test_timesheet_stream_latest_page_wins_across_restarts(spark, sf_mid, scratch):
    rows = read_table(spark, sf_mid, "timesheet_rows")
    pages = sorted({r.page for r in rows.select("page").distinct().collect()}, reverse=True)
    files = _land_in_parts(rows, F.col("page"), scratch, "ts", pages)  # highest page lands first
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    half = max(1, len(files) // 2)
    _drop(files, landing, 0, half)
    jobs.timesheet_stream(spark, landing, out, ck)
    before = jobs.current_timesheets(spark, out).collect()
    assert compact(spark, out, jobs.TIMESHEET_KEYS) >= 0
    assert Counter(map(tuple, jobs.current_timesheets(spark, out).collect())) == Counter(map(tuple, before))
    _drop(files, landing, half, len(files))
    jobs.timesheet_stream(spark, landing, out, ck)
    jobs.timesheet_stream(spark, landing, out, ck)  # nothing new: changes nothing
    got = jobs.current_timesheets(spark, out)
    want = time_jobs.silver_timesheets(spark, sf_mid)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fx_stream_matches_batch_choice(spark, sf_mid, scratch):
    quotes = read_table(spark, sf_mid, "fx_quotes")
    files = _land_in_parts(quotes, F.pmod(F.col("quote_id"), F.lit(3)), scratch, "fx", [2, 0, 1])
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _drop(files, landing, 0, 1)
    jobs.fx_quote_stream(spark, landing, out, ck)
    _drop(files, landing, 1, len(files))
    jobs.fx_quote_stream(spark, landing, out, ck)
    got = jobs.current_fx_rate(spark, out, load_rules(spark, sf_mid)).collect()
    want = finance.fx_rate_select(spark, sf_mid).collect()
    assert got == want


def test_report_slice_stream_matches_full_selection(spark, sf_mid, scratch):
    slices = read_table(spark, sf_mid, "report_slices")
    files = _land_in_parts(slices, F.pmod(F.col("slice_id"), F.lit(2)), scratch, "rs", [1, 0])
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _drop(files, landing, 0, 1)
    jobs.report_slice_stream(spark, landing, out, ck)
    _drop(files, landing, 1, len(files))
    jobs.report_slice_stream(spark, landing, out, ck)
    got = jobs.current_slices(spark, out)
    want = accounting.report_slice_selection(spark, sf_mid, light=False)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
