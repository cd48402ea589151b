"""Labour: payroll cost and worked hours per pay period, location, pillar and unit.

Pay periods are closed intervals of a small calendar.  Rather than a range join, the
calendar is expanded to one row per day (a few thousand rows, broadcast) and rows
find their period by an equi-join on the shifted date.  Per-period fiscal years are
settled by aggregating to one row per (offset, period) and joining back, so no window
ever holds a whole busy location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.classify import pillar_sql
from ledgerlake.functions.columns import (contains_ci, pay_period_name, remap_sql, sql_map, sql_name,
                                          strip_blanks_sql)
from ledgerlake.operators.allocation import fail_when_any
from ledgerlake.sources.rules import Rules

PERIODS_PER_YEAR = 26
LEVEL1_KEYS = ["Location", "PPName", "Pillar", "FiscalYear", "Cycle", "PPNum"]
LEVEL1_COLUMNS = LEVEL1_KEYS + ["TotalAmount", "Unit", "AmountPerUnit", "Count", "Mode"]
LEVEL2_COLUMNS = ["Location", "FiscalYear", "Pillar", "AmountPerUnit", "Count", "Mode"]
LEVEL3_COLUMNS = ["FiscalYear", "Pillar", "AmountPerUnit", "Count", "Mode"]
SUMMARY_COLUMNS = ["level", "Mode", "Location", "PPName", "Pillar", "FiscalYear", "Cycle", "PPNum",
                   "TotalAmount", "Unit", "AmountPerUnit", "Count"]


# --- units ----------------------------------------------------------------------

def location_units(site_inputs: DataFrame, rules: Rules) -> DataFrame:
    """Units per location: trimmed, renamed by the units location map, with pillar."""
    loc = remap_sql(strip_blanks_sql("`location`"), rules.mapping("location.units"))
    return (site_inputs.where(F.col("sheet") == "units")
            .select(F.expr(loc).alias("Location"), F.col("unit").alias("Unit"),
                    F.expr(pillar_sql(loc, rules)).alias("Pillar")))


def unit_rollup(units: DataFrame, rules: Rules) -> DataFrame:
    """The regional location gets the summed units of its members; 0 units become 1.

    Each member counts once.  The job fails if a member has no units row or the
    regional location is absent.
    """
    region = rules.regional_location
    members = list(dict.fromkeys(rules.regional_members))
    member_units = (units.where(F.col("Location").isin(members))
                    .groupBy("Location").agg(F.max("Unit").alias("Unit")))
    total = member_units.agg(F.sum("Unit").alias("_region_units"),
                             F.count(F.lit(1)).alias("_members"))
    region_total = total.withColumn("Location", F.lit(region))
    out = units.join(region_total, "Location", "left").select(
        "Location",
        F.when(F.col("Location") == region, F.col("_region_units")).otherwise(F.col("Unit")).alias("Unit"),
        "Pillar")
    out = out.withColumn("Unit", F.when(F.col("Unit") == 0, F.lit(1.0)).otherwise(F.col("Unit")))
    bad = (region_total.where(F.col("_members") < len(members))
           .unionByName(region_total.join(units, "Location", "left_anti")))
    return fail_when_any(out, bad, "regional ranch units are incomplete")


# --- pay periods ------------------------------------------------------------------

def calendar_days(calendar: DataFrame) -> DataFrame:
    """One row per calendar day with its period, cycle and period name."""
    return calendar.select(
        F.explode(F.sequence("START", "END")).alias("_day"),
        F.col("PP").alias("PPNum"), "Cycle", pay_period_name("Cycle", "PP").alias("PPName"))


def offset_days(location: str, rules: Rules) -> Column:
    """Days to shift a row's date back before finding its pay period, by location."""
    offsets = {k: int(v) for k, v in rules.mapping("period_offset_days").items()}
    default = str(rules.default_offset_days)
    if not offsets:
        return F.expr(default)
    return F.expr(f"coalesce(try_element_at({sql_map(offsets)}, {sql_name(location)}), {default})")


def assign_pay_periods(rows: DataFrame, calendar: DataFrame, rules: Rules, date_col: str) -> DataFrame:
    """Place rows in pay periods after a per-location day shift.

    Rows shifted before the earliest date are dropped; rows in no period get NULL
    period columns.  Each row's fiscal year becomes the highest fiscal year among rows
    with the same offset and period name.  These years are broadcast: there is at most one
    row for each period of the calendar and offset of the rules, however many rows there are.
    """
    earliest = F.lit(rules.earliest_shifted_date).cast("date")
    shifted = (rows.withColumn("_offset", offset_days("Location", rules))
               .withColumn("_day", F.date_sub(F.col(date_col), F.col("_offset")))
               .where(F.col("_day") >= earliest))
    placed = shifted.join(calendar_days(calendar), "_day", "left")
    fy = (placed.where(F.col("PPName").isNotNull())
          .groupBy("_offset", "PPName").agg(F.max("FiscalYear").alias("_fy")))
    return (placed.join(F.broadcast(fy), ["_offset", "PPName"], "left")
            .withColumn("FiscalYear", F.coalesce(F.col("_fy"), F.col("FiscalYear")))
            .drop("_fy", "_offset", "_day"))


def rows_outside_periods(assigned: DataFrame) -> DataFrame:
    """Rows that fell in no pay period (reported, not dropped)."""
    return assigned.where(F.col("PPName").isNull())


def pay_period_dimension(assigned: DataFrame) -> DataFrame:
    """One row per observed period with its earliest fiscal year."""
    return (assigned.where(F.col("PPName").isNotNull())
            .groupBy("PPName").agg(F.min("PPNum").alias("PPNum"), F.min("Cycle").alias("Cycle"),
                                   F.min("FiscalYear").alias("FiscalYear"))
            .select("PPName", "PPNum", "Cycle", "FiscalYear"))


def payroll_select(gold: DataFrame, accounts: DataFrame, rules: Rules, category: str = "Labour") -> DataFrame:
    """Gold P&L rows on wage accounts from the first pay period on, accruals excluded."""
    wage = accounts.where(F.col("Category") == category).select("AccID").distinct()
    earliest = F.lit(rules.earliest_shifted_date).cast("date")
    return (gold.join(wage, "AccID", "left_semi")
            .where(F.col("TransactionDate") >= earliest)
            .where(~contains_ci("Memo", "accrual"))
            .select(*gold.columns))


# --- summaries ----------------------------------------------------------------------

def roll_up_region(location: str | Column, rules: Rules) -> Column:
    region = rules.regional_location
    members = rules.regional_members
    loc = F.col(location) if isinstance(location, str) else location
    return F.when(loc.isin(members), F.lit(region)).otherwise(loc) if region and members else loc


def by_period(rows: DataFrame, units: DataFrame, rules: Rules, measure: Column, mode: str) -> DataFrame:
    """Level 1: measure summed per location and pay period, and per unit per year."""
    keyed = rows.withColumn("Location", roll_up_region("Location", rules))
    for k in LEVEL1_KEYS:
        keyed = keyed.where(F.col(k).isNotNull())
    summed = keyed.groupBy(*LEVEL1_KEYS).agg(F.sum(measure).cast("double").alias("TotalAmount"))
    return (summed.join(units.select("Location", "Unit"), "Location", "left")
            .withColumn("AmountPerUnit",
                        F.try_divide(F.col("TotalAmount"), F.col("Unit")) * F.lit(float(PERIODS_PER_YEAR)))
            .withColumn("Count", F.lit(1).cast("long"))
            .withColumn("Mode", F.lit(mode))
            .select(*LEVEL1_COLUMNS))


def by_location(level1: DataFrame) -> DataFrame:
    """Level 2: mean per-unit rate over periods and period count per location and year."""
    return (level1.groupBy("Location", "FiscalYear", "Pillar", "Mode")
            .agg(F.avg("AmountPerUnit").alias("AmountPerUnit"), F.sum("Count").alias("Count"))
            .select(*LEVEL2_COLUMNS))


def by_pillar(level2: DataFrame) -> DataFrame:
    """Level 3: unweighted mean of the location means, per pillar and year."""
    return (level2.groupBy("FiscalYear", "Pillar", "Mode")
            .agg(F.avg("AmountPerUnit").alias("AmountPerUnit"), F.sum("Count").alias("Count"))
            .select(*LEVEL3_COLUMNS))


def stack_levels(levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Summaries of all levels in one table; columns a level lacks are NULL."""
    out = None
    for level, df in levels:
        df = df.withColumn("level", F.lit(level))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out.select(*SUMMARY_COLUMNS)


def locations_with_several_pillars(level1: DataFrame) -> DataFrame:
    return (level1.groupBy("Mode", "Location").agg(F.count_distinct("Pillar").alias("pillars"))
            .where(F.col("pillars") > 1))


def units_coverage(level1: DataFrame, units: DataFrame, rules: Rules) -> DataFrame:
    """Level-1 locations without a units row; regional ranch members are exempt."""
    return (level1.select("Mode", "Location").distinct()
            .join(units.select("Location"), "Location", "left_anti")
            .where(~F.col("Location").isin(rules.regional_members))
            .select("Mode", "Location"))


def calendar_problems(calendar: DataFrame) -> DataFrame:
    """Overlaps, gaps and inverted periods of a pay calendar (no rows: valid).

    The calendar is a small fixed table (26 periods a year), so ordering it in one
    window is cheap.
    """
    w = Window.orderBy("START", "END")
    nxt = calendar.select("START", "END", F.lead("START").over(w).alias("next_START"))
    pairs = (nxt.where(F.col("next_START").isNotNull()
                       & (F.col("next_START") != F.date_add(F.col("END"), 1)))
             .withColumn("problem", F.when(F.col("next_START") <= F.col("END"), "overlap").otherwise("gap")))
    inverted = (calendar.where(F.col("END") < F.col("START"))
                .select("START", "END", F.lit(None).cast("date").alias("next_START"),
                        F.lit("inverted").alias("problem")))
    return pairs.unionByName(inverted)


# --- location rules for labour sources ------------------------------------------------

def apply_in_order(df: DataFrame, rules: list[tuple[str, dict[str, str]]]) -> DataFrame:
    """Apply conditional rewrites in order; each rule sees the result of the previous one.

    A rule is ``(condition, {column: new value})`` in SQL text, e.g. folding listed
    payroll sites into ``Unassigned`` before a broader rule folds other corporate sites.
    Rules run as one projection each, inside the same stage.
    """
    for condition, updates in rules:
        df = df.withColumns({c: F.expr(f"CASE WHEN {condition} THEN {v} ELSE {sql_name(c)} END")
                             for c, v in updates.items()})
    return df


def match_group_locations(groups: DataFrame, location_rules: DataFrame) -> DataFrame:
    """Map time-tracking groups to ledger locations by a table of rules.

    ``location_rules`` has ``corp_short, kind, pattern, location, rule_no``; ``kind`` is
    ``exact`` (name equals pattern), ``contains`` (name contains pattern) or ``corp``
    (every group of the corp).  When several rules match a group the highest
    ``rule_no`` wins.  Rules and groups are small, fixed tables; the rules side is
    joined per corp and each group keeps one row.  Adds ``Location`` (NULL when no rule
    matches).
    """
    name = F.col("g.group_name")
    pattern = F.col("r.pattern")
    matches = (((F.col("r.kind") == "exact") & (name == pattern))
               | ((F.col("r.kind") == "contains") & (F.instr(name, pattern) > 0))
               | (F.col("r.kind") == "corp"))
    joined = groups.alias("g").join(location_rules.alias("r"),
                                    (F.col("g.corp_short") == F.col("r.corp_short")) & matches, "left")
    best = joined.groupBy("g.corp_short", "g.group_name").agg(
        F.max_by(F.col("r.location"), F.col("r.rule_no")).alias("Location"))
    return groups.join(best, ["corp_short", "group_name"], "left")
