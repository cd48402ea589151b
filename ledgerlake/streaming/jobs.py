"""Streaming jobs that keep current-state tables up to date from landed files.

* FX quotes -> the current USD to CAD rate.
* Report fetches -> the current fetch per corp, report and quarter.
* Timesheet result pages -> the current timesheet table, later page winning.

Each ``*_stream`` function runs the stream over a landing folder with a checkpoint
that makes it restartable; each ``(spark, root)`` job streams a stored table from
scratch into a fresh folder under the cluster's checkpoint root and returns the
resulting current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import fx, timesheets
from ledgerlake.sources.rules import Rules, load_rules
from ledgerlake.sources.tables import SCHEMAS, table_path
from ledgerlake.streaming.latest import current_state, new_run_folder, run_latest_stream

FX_KEYS = ["provider"]
FX_ORDER = ["observed_at", "quote_id"]
FX_VALUES = ["rate", "priority"]

SLICE_KEYS = ["Corp", "report", "slice_start"]
SLICE_ORDER = ["fetched_at", "slice_id"]
SLICE_COLUMNS = ["slice_id", "Corp", "report", "slice_start", "fetched_at"]

TIMESHEET_KEYS = ["organisation", "id"]
TIMESHEET_ORDER = ["page"]
TIMESHEET_VALUES = [c for c in timesheets.RAW_TIMESHEET_FIELDS if c not in TIMESHEET_KEYS]


def landed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed Parquet files of ``table`` under ``path`` (read with its schema).

    ``path`` may be a folder, a single file or a glob pattern.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def fx_quote_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, **kw) -> None:
    source = landed_stream(spark, landing, "fx_quotes", kw.pop("max_files_per_trigger", None))
    run_latest_stream(spark, source, FX_KEYS, FX_ORDER, FX_VALUES, out, checkpoint, **kw)


def current_fx_rate(spark: SparkSession, out: str, rules: Rules) -> DataFrame:
    """The rate chosen from the providers' current quotes."""
    return fx.choose_rate(current_state(spark, out, FX_KEYS), rules)


def report_slice_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, **kw) -> None:
    source = landed_stream(spark, landing, "report_slices", kw.pop("max_files_per_trigger", None))
    run_latest_stream(spark, source, SLICE_KEYS, SLICE_ORDER, ["slice_id"], out, checkpoint, **kw)


def current_slices(spark: SparkSession, out: str) -> DataFrame:
    return current_state(spark, out, SLICE_KEYS).select(*SLICE_COLUMNS)


def timesheet_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, **kw) -> None:
    source = landed_stream(spark, landing, "timesheet_rows", kw.pop("max_files_per_trigger", None))
    run_latest_stream(spark, source, TIMESHEET_KEYS, TIMESHEET_ORDER, TIMESHEET_VALUES, out, checkpoint, **kw)


def current_timesheets(spark: SparkSession, out: str) -> DataFrame:
    """The conformed timesheet table from the stream's current records."""
    records = current_state(spark, out, TIMESHEET_KEYS)
    return timesheets.conform_timesheets(records)


# --- jobs over the stored tables ------------------------------------------------------

def stored_table_glob(root: str, name: str) -> str:
    """A glob matching the stored table whether it is one file or a folder of files."""
    return table_path(root, name)[:-1] + "[t]"


def fx_quote_stream_rate(spark: SparkSession, root: str) -> DataFrame:
    """The current USD to CAD rate, kept by a stream over the landed quotes."""
    run = new_run_folder(spark, "fx_quotes")
    fx_quote_stream(spark, stored_table_glob(root, "fx_quotes"), f"{run}/out", f"{run}/checkpoint")
    return current_fx_rate(spark, f"{run}/out", load_rules(spark, root))


def report_slice_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current fetch per corp, report and quarter, kept by a stream over the fetches."""
    run = new_run_folder(spark, "report_slices")
    report_slice_stream(spark, stored_table_glob(root, "report_slices"), f"{run}/out", f"{run}/checkpoint")
    return current_slices(spark, f"{run}/out")


def timesheet_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """The timesheet table, kept by a stream over landed pages (later page wins)."""
    run = new_run_folder(spark, "timesheets")
    timesheet_stream(spark, stored_table_glob(root, "timesheet_rows"), f"{run}/out", f"{run}/checkpoint")
    return current_timesheets(spark, f"{run}/out")
