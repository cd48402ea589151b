"""Labour jobs: payroll and hours per pay period, location and pillar, and per unit."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import labour, overrides, timesheets
from ledgerlake.functions.classify import pillar
from ledgerlake.functions.columns import fiscal_year
from ledgerlake.operators.finance import GOLD_COLUMNS
from ledgerlake.plans.common import Lake
from ledgerlake.plans.time import refresh_time_store
from ledgerlake.sources import sinks
from ledgerlake.sources.sinks import stored

HOURS_DETAIL_COLUMNS = [
    "id", "user_id", "full_name", "group_name", "jobcode_name", "Location", "Pillar", "date", "duration",
    "FiscalYear", "PPNum", "PPName", "Cycle", "corp",
]


class LabourLake(Lake):
    @property
    def units(self) -> DataFrame:
        return labour.unit_rollup(labour.location_units(self.table("site_inputs"), self.rules), self.rules)

    @property
    def payroll_rows(self) -> DataFrame:
        return labour.payroll_select(self.gold_ledger, self.accounts, self.rules)

    @property
    def payroll_periods(self) -> DataFrame:
        assigned = labour.assign_pay_periods(self.payroll_rows, self.table("pay_calendar"), self.rules,
                                             "TransactionDate")
        return assigned.select(*GOLD_COLUMNS, "PPNum", "PPName", "Cycle")

    @cached_property
    def timesheets(self) -> DataFrame:
        return timesheets.silver_timesheets(self.table("timesheet_rows"))

    @property
    def time_users(self) -> DataFrame:
        return timesheets.silver_time_users(self.table("time_refs"))

    @property
    def time_jobcodes(self) -> DataFrame:
        return timesheets.silver_time_groups_jobcodes(self.table("time_refs")).where(F.col("kind") == "jobcode")

    @property
    def payroll_rolled_up(self) -> DataFrame:
        return overrides.roll_up_payroll(self.payroll_periods, self.overrides("payroll"), self.rules)

    @cached_property
    def group_locations(self) -> DataFrame:
        """Few rows that several steps look up, so they are worked out once."""
        groups = timesheets.silver_time_groups_jobcodes(self.table("time_refs")).where(F.col("kind") == "group")
        return stored(overrides.group_locations(groups, self.overrides("hours"), self.rules))

    @cached_property
    def hours_enriched(self) -> DataFrame:
        """Timesheets with user, group and job code names (before pay periods)."""
        groups = self.group_locations.select("group_id", "group_name", "Location")
        jobs = self.time_jobcodes.select(F.col("ref_id").alias("jobcode_id"), F.col("name").alias("jobcode_name"))
        ts = self.timesheets
        enriched = (ts.join(self.time_users.select("user_id", "full_name", "group_id"), "user_id", "left")
                    .join(groups, "group_id", "left")
                    .join(jobs, "jobcode_id", "left"))
        return (enriched
                .withColumn("Pillar", pillar("Location", self.rules))
                .replace("Missing", "Unclassified", "Pillar")
                .withColumn("FiscalYear", fiscal_year("date")))

    @property
    def hours_detail(self) -> DataFrame:
        assigned = labour.assign_pay_periods(self.hours_enriched, self.table("pay_calendar"), self.rules, "date")
        return assigned.select(*HOURS_DETAIL_COLUMNS)

    @property
    def payroll_level1(self) -> DataFrame:
        return labour.by_period(self.payroll_periods, self.units, self.rules, F.col("AmountDisplay"), "Payroll")

    @property
    def hours_level1(self) -> DataFrame:
        return labour.by_period(self.hours_detail, self.units, self.rules, F.col("duration"), "Hours")


    @property
    def summary(self) -> DataFrame:
        """Payroll and hours of all three levels in one table."""
        levels = []
        for level1 in (stored(self.payroll_level1), stored(self.hours_level1)):
            level2 = labour.by_location(level1)
            levels += [(1, level1), (2, level2), (3, labour.by_pillar(level2))]
        return labour.stack_levels(levels)


class StoredTimeLake(LabourLake):
    """The labour inputs with timesheets, users and job codes from a refreshed store."""

    def __init__(self, spark: SparkSession, root: str, store: str):
        super().__init__(spark, root)
        self.store = store

    @cached_property
    def timesheets(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.store}/timesheets")

    @property
    def time_users(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.store}/users")

    @property
    def time_jobcodes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.store}/jobcodes")


def location_units(spark: SparkSession, root: str) -> DataFrame:
    """Units per location with pillar."""
    lk = Lake(spark, root)
    return labour.location_units(lk.table("site_inputs"), lk.rules)


def unit_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units with the regional ranch total and no zero units."""
    return LabourLake(spark, root).units


def payroll_select(spark: SparkSession, root: str) -> DataFrame:
    """Payroll cost rows of the gold P&L."""
    return LabourLake(spark, root).payroll_rows


def pay_period_assign(spark: SparkSession, root: str) -> DataFrame:
    """Payroll rows placed in pay periods."""
    return LabourLake(spark, root).payroll_periods


def pay_period_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Each observed pay period once with its earliest fiscal year."""
    return labour.pay_period_dimension(LabourLake(spark, root).payroll_periods)


def payroll_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Payroll cost per location and pay period, and per unit on a yearly basis (26 periods)."""
    return LabourLake(spark, root).payroll_level1


def payroll_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-unit payroll rate over pay periods and period count, per location and fiscal year."""
    return labour.by_location(LabourLake(spark, root).payroll_level1)


def payroll_by_pillar(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the location payroll rates and summed period count, per pillar and year."""
    return labour.by_pillar(labour.by_location(LabourLake(spark, root).payroll_level1))


def hours_detail(spark: SparkSession, root: str) -> DataFrame:
    """Timesheets enriched for labour-hour reporting."""
    return LabourLake(spark, root).hours_detail


def hours_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Worked hours per location and pay period, and per unit on a yearly basis (26 periods)."""
    return LabourLake(spark, root).hours_level1


def hours_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-unit hours rate over pay periods and period count, per location and fiscal year."""
    return labour.by_location(LabourLake(spark, root).hours_level1)


def hours_by_pillar(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the location hour rates and summed period count, per pillar and year."""
    return labour.by_pillar(labour.by_location(LabourLake(spark, root).hours_level1))


def labour_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payroll and hours summaries of all three levels in one table."""
    return LabourLake(spark, root).summary


def units_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Labour locations without units."""
    lk = LabourLake(spark, root)
    level1 = lk.payroll_level1.unionByName(lk.hours_level1)
    return labour.units_coverage(level1, lk.units, lk.rules)


def payroll_location_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Payroll rows with listed sites folded into the locations that payroll is reported at."""
    return LabourLake(spark, root).payroll_rolled_up


def hours_location_rules(spark: SparkSession, root: str) -> DataFrame:
    """The ledger location of each time-tracking group, NULL where no rule gives one."""
    return LabourLake(spark, root).group_locations


def unmapped_time_groups(spark: SparkSession, root: str) -> DataFrame:
    """Time-tracking groups without a ledger location and the hours lost to the summaries."""
    lk = LabourLake(spark, root)
    return overrides.unmapped_groups(lk.group_locations, lk.time_users, lk.timesheets)


def labour_cost_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """What an hour of labour costs per location and pay period."""
    lk = LabourLake(spark, root)
    return overrides.labour_cost_per_hour(lk.payroll_rolled_up, lk.hours_detail)


def pay_calendar_check(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps, gaps and inverted periods of the pay calendar."""
    return labour.calendar_problems(Lake(spark, root).table("pay_calendar"))


def write_labour(spark: SparkSession, root: str, out: str) -> None:
    """Production run over the landed tables: see :func:`write_labour_tables`."""
    lk = LabourLake(spark, root)
    lk.__dict__["timesheets"] = stored(lk.timesheets)
    write_labour_tables(lk, out)


def refresh_labour(spark: SparkSession, root: str, pages: str, store: str, out: str) -> DataFrame:
    """Production run from freshly landed time-tracking pages to the labour summary.

    The log of pages brings the stored timesheets, users and job codes up to date; hours are
    then summed from these, beside payroll from the ledger.  Returns the written summary.
    """
    refresh_time_store(spark, pages, store)
    write_labour_tables(StoredTimeLake(spark, root, store), out)
    return spark.read.parquet(f"{out}/labour_summary")


def write_labour_tables(lk: LabourLake, out: str) -> None:
    """Write details and the three summary levels of payroll and hours.

    Fails if a dimension join changed the timesheet row count or if a location carries
    more than one pillar; rows outside every pay period are written as a report.
    """
    # Both are stored tables by now, so counting them reads no rows.
    lk.__dict__["hours_enriched"] = stored(lk.hours_enriched)
    if lk.hours_enriched.count() != lk.timesheets.count():
        raise ValueError("a time dimension join changed the timesheet row count")
    summary = stored(lk.summary)
    if not labour.locations_with_several_pillars(summary.where("level = 1")).isEmpty():
        raise ValueError("a labour location carries more than one pillar")
    sinks.write_table(lk.payroll_rolled_up, f"{out}/payroll_detail")
    sinks.write_table(overrides.unmapped_groups(lk.group_locations, lk.time_users, lk.timesheets), f"{out}/unmapped_time_groups")
    sinks.write_table(labour.rows_outside_periods(lk.payroll_periods), f"{out}/payroll_outside_periods")
    sinks.write_table(labour.pay_period_dimension(lk.payroll_periods), f"{out}/pay_periods")
    sinks.write_table(lk.hours_detail, f"{out}/hours_detail")
    sinks.write_table(labour.location_units(lk.table("site_inputs"), lk.rules), f"{out}/location_units")
    sinks.write_table(lk.units, f"{out}/units")
    for level in (1, 2, 3):
        sinks.write_table(summary.where(F.col("level") == level), f"{out}/labour_level_{level}")
    sinks.write_table(summary, f"{out}/labour_summary")
