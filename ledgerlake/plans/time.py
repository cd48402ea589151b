"""Time-tracking jobs: conformed timesheets, users, groups and job codes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import timesheets
from ledgerlake.plans.common import Lake
from ledgerlake.sources import sinks
from ledgerlake.sources.landed import read_page_log
from ledgerlake.sources.sinks import stored


def silver_timesheets(spark: SparkSession, root: str) -> DataFrame:
    """Timesheets, latest page winning, with local times, hours and week."""
    return timesheets.silver_timesheets(Lake(spark, root).table("timesheet_rows"))


def double_counted_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours that overlapping timesheets of one worker count more than once, per day."""
    return timesheets.double_counted_hours(silver_timesheets(spark, root))


def silver_time_users(spark: SparkSession, root: str) -> DataFrame:
    """Time-tracking users with full names and prefixed ids."""
    return timesheets.silver_time_users(Lake(spark, root).table("time_refs"))


def silver_time_groups_jobcodes(spark: SparkSession, root: str) -> DataFrame:
    """Active groups and all job codes, tagged by kind."""
    return timesheets.silver_time_groups_jobcodes(Lake(spark, root).table("time_refs"))


def time_dimension_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated dimension keys that timesheets reference."""
    lk = Lake(spark, root)
    refs = lk.table("time_refs")
    return timesheets.duplicate_referenced_keys(
        timesheets.silver_time_users(refs), timesheets.silver_time_groups_jobcodes(refs),
        timesheets.silver_timesheets(lk.table("timesheet_rows")))


def refresh_timesheets(spark: SparkSession, batch_rows: DataFrame, store_path: str) -> None:
    """Refresh the stored timesheet table with newly landed rows.

    Every week the batch touches is replaced whole, so records deleted at the source
    disappear; weeks the batch does not touch are left on disk as they are.
    """
    batch = timesheets.silver_timesheets(batch_rows)
    sinks.replace_partitions(batch.hint("rebalance", "weekof"), store_path, ["weekof"])


def upsert_time_dimensions(spark: SparkSession, refs: DataFrame, users_path: str, jobcodes_path: str,
                           staging: str) -> None:
    """Upsert users and job codes into their stored tables: new beats old.

    The merged rows are first written to ``staging`` (a fresh folder) and then
    copied over the store, so the store is never read while it is being replaced.
    """
    from pyspark.sql import functions as F

    new_users = timesheets.silver_time_users(refs)
    new_jobs = timesheets.silver_time_groups_jobcodes(refs).where(F.col("kind") == "jobcode")
    for new, path, key, name in ((new_users, users_path, ["user_id"], "users"),
                                 (new_jobs, jobcodes_path, ["ref_id"], "jobcodes")):
        try:
            old = spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else must not cost the stored rows
                raise
            old = None
        merged = new if old is None else timesheets.upsert(old, new, key)
        sinks.write_table(merged, f"{staging}/{name}")
        sinks.write_table(spark.read.parquet(f"{staging}/{name}"), path)


def refresh_time_store(spark: SparkSession, pages: str, store: str) -> None:
    """Bring the stored timesheets, users and job codes under ``store`` up to date with a
    log of landed pages; a second run over the same pages changes nothing."""
    sheets, refs = read_page_log(spark, pages)
    refresh_timesheets(spark, sheets, f"{store}/timesheets")
    upsert_time_dimensions(spark, stored(refs), f"{store}/users", f"{store}/jobcodes", f"{store}/staging/{uuid.uuid4().hex}")
