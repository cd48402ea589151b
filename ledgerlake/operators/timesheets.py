"""Time tracking: timesheets, users, groups and job codes.

Landed result pages repeat records: a record edited later comes again on a later
page, which wins.  Deduplication is one aggregation keyed by organisation and record
id (``max_by`` on the page), which combines partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import capitals, local_wall_clock, week_monday

TIMESHEET_COLUMNS = [
    "id", "user_id", "jobcode_id", "created_by_user_id", "state", "start", "end", "duration", "date",
    "weekof", "tz", "type", "on_the_clock", "notes", "corp", "corp_short",
]
USER_COLUMNS = [
    "user_id", "group_id", "first_name", "last_name", "full_name", "username", "employee_number",
    "active", "created", "last_modified", "corp", "corp_short",
]
REF_COLUMNS = ["kind", "ref_id", "name", "type", "active", "managers", "corp", "corp_short"]

RAW_TIMESHEET_FIELDS = [
    "id", "user_id", "jobcode_id", "created_by_user_id", "state", "start", "end", "duration", "date",
    "tz", "type", "on_the_clock", "notes", "last_modified", "organisation",
]


def latest_page(rows: DataFrame) -> DataFrame:
    """One raw record per (organisation, id): the one from the highest page."""
    best = rows.groupBy("organisation", "id").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in RAW_TIMESHEET_FIELDS]), F.col("page")).alias("r"))
    return best.select("r.*")


def conform_timesheets(records: DataFrame) -> DataFrame:
    """Prefixed ids, local wall-clock start and end, hours and week of raw records."""
    short = capitals("organisation")

    def pid(c: str):
        return F.concat(short, F.col(c).cast("string"))

    day = F.to_date("date")
    return records.select(
        pid("id").alias("id"), pid("user_id").alias("user_id"), pid("jobcode_id").alias("jobcode_id"),
        pid("created_by_user_id").alias("created_by_user_id"), "state",
        local_wall_clock("start").alias("start"), local_wall_clock("`end`").alias("end"),
        (F.col("duration") / F.lit(3600.0)).alias("duration"),
        day.alias("date"), week_monday(day).alias("weekof"),
        "tz", "type", "on_the_clock", "notes",
        F.col("organisation").alias("corp"), short.alias("corp_short"))


def silver_timesheets(rows: DataFrame) -> DataFrame:
    return conform_timesheets(latest_page(rows))


def silver_time_users(refs: DataFrame) -> DataFrame:
    short = capitals("organisation")
    return refs.where(F.col("kind") == "user").select(
        F.concat(short, F.col("id").cast("string")).alias("user_id"),
        F.concat(short, F.col("group_id").cast("string")).alias("group_id"),
        "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "username", "employee_number", "active", "created", "last_modified",
        F.col("organisation").alias("corp"), short.alias("corp_short"))


def silver_time_groups_jobcodes(refs: DataFrame) -> DataFrame:
    """Active groups (managers joined, ``NA`` if none) and all job codes, by kind."""
    short = capitals("organisation")
    managers = F.transform("manager_ids", lambda m: F.concat(short, m))
    joined = F.when(F.coalesce(F.size("manager_ids"), F.lit(0)) <= 0, F.lit("NA")) \
        .otherwise(F.array_join(managers, ","))
    is_group = F.col("kind") == "group"
    return (refs.where((is_group & F.col("active")) | (F.col("kind") == "jobcode"))
            .select("kind", F.concat(short, F.col("id").cast("string")).alias("ref_id"), "name", "type",
                    "active", F.when(is_group, joined).alias("managers"),
                    F.col("organisation").alias("corp"), short.alias("corp_short")))


def double_counted_hours(timesheets: DataFrame) -> DataFrame:
    """Days on which timesheets of one worker overlap, with the hours counted more than once.

    A timesheet is cut at midnight into pieces of one local day.  A piece covers what lies
    after the latest end so far, so each worker's day is gone through once, in order.
    """
    def seconds(time: str) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.expr(f"extract(SECOND FROM `{time}`)")

    first, last = F.to_date("start"), F.to_date("end")
    pieces = (timesheets.where(F.col("end") > F.col("start"))
              .select("corp", "user_id", "start", "end", F.explode(F.sequence(first, last)).alias("day"))
              .select("corp", "user_id", "day", F.when(first == F.col("day"), seconds("start")).otherwise(0).alias("from"),
                      F.when(last == F.col("day"), seconds("end")).otherwise(86400).alias("to"))
              .where(F.col("to") > F.col("from"))
              .groupBy("corp", "user_id", "day", "from", "to").agg(F.count(F.lit(1)).alias("n")))
    before = (Window.partitionBy("corp", "user_id", "day").orderBy("from", "to")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.coalesce(F.max("to").over(before), F.lit(0))
    fresh = pieces.withColumn("new", F.greatest(F.col("to") - F.greatest("from", reached), F.lit(0)))
    logged, covered = F.sum((F.col("to") - F.col("from")) * F.col("n")), F.sum("new")
    return (fresh.groupBy("corp", "user_id", "day").agg(logged.alias("logged"), covered.alias("covered"))
            .where(F.col("logged") > F.col("covered"))
            .select("corp", "user_id", "day", *[(seconds.cast("double") / 3600).alias(name) for name, seconds in (
                ("LoggedHours", F.col("logged")), ("CoveredHours", F.col("covered")),
                ("DoubleHours", F.col("logged") - F.col("covered")))]))


def replace_weeks(store: DataFrame, batch: DataFrame, week: str = "weekof") -> DataFrame:
    """Stored rows of weeks the batch does not touch, plus every batch row.

    Replacing whole weeks lets deletions in the source propagate.  The batch's week
    list is small and distinct, so the anti-join broadcasts it.
    """
    weeks = batch.select(week).distinct()
    return store.join(weeks, week, "left_anti").select(*store.columns).unionByName(batch.select(*store.columns))


def upsert(store: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 upsert: batch rows replace stored rows with the same key; old-only rows stay."""
    return (store.join(batch.select(*keys).distinct(), keys, "left_anti").select(*store.columns)
            .unionByName(batch.select(*store.columns)))


def duplicate_referenced_keys(users: DataFrame, refs: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Dimension keys occurring more than once that timesheets reference.

    Such keys would multiply timesheet rows in the enrichment joins.
    """
    dups_user = (users.groupBy(F.col("user_id").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1).withColumn("dimension", F.lit("user")))
    dups_ref = (refs.groupBy(F.col("kind").alias("dimension"), F.col("ref_id").alias("key"))
                .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    used_users = timesheets.select(F.col("user_id").alias("key")).distinct()
    used_groups = (timesheets.select("user_id").distinct()
                   .join(users.select("user_id", "group_id"), "user_id")
                   .select(F.col("group_id").alias("key")).distinct())
    used_jobs = timesheets.select(F.col("jobcode_id").alias("key")).distinct()
    out = (dups_user.join(used_users, "key", "left_semi")
           .unionByName(dups_ref.where(F.col("dimension") == "group").join(used_groups, "key", "left_semi"))
           .unionByName(dups_ref.where(F.col("dimension") == "jobcode").join(used_jobs, "key", "left_semi")))
    return out.select("dimension", "key", "copies")
