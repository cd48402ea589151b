"""Income statement: profit-type sums and the derived margin lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY
from ledgerlake.sources.tables import BUDGET_MONTHS

SUMMARY_KEYS = ["FiscalYear", "Month", "Location", "Pillar", "ProfitType", "DataType"]
STATEMENT_KEYS = ["FiscalYear", "Month", "Location", "Pillar", "DataType"]
SUMMARY_COLUMNS = SUMMARY_KEYS + ["AmountDisplay"]

# Profit types the derived lines are built from.
SALES = "Sales Revenue"
COGS = "Cost of Goods Sold"
DIRECT = "Direct Operating Expenses"
OTHER_OPERATING_REVENUE = "Other Operating Revenue"
OVERHEADS = "Operating Overheads"
OTHER_INCOME = "Other Income"
OTHER_EXPENSE = "Other Expense"


def income_statement_profit_types(accounts: DataFrame) -> DataFrame:
    """``AccID -> ProfitType`` of income-statement accounts only."""
    return (accounts.where(F.col("AccountingType") == "Income Statement")
            .select("AccID", "ProfitType").distinct())


def profit_type_summary(budget_actual: DataFrame, accounts: DataFrame) -> DataFrame:
    """Budget and actual amounts summed by fiscal month, location, pillar and profit type.

    Rows whose account is not an income-statement account, or with any NULL key, are
    left out.
    """
    joined = budget_actual.join(income_statement_profit_types(accounts), "AccID", "inner")
    for k in SUMMARY_KEYS:
        joined = joined.where(F.col(k).isNotNull())
    return (joined.groupBy(*SUMMARY_KEYS)
            .agg(F.sum("AmountCAD").cast(MONEY).alias("AmountDisplay"))
            .select(*SUMMARY_COLUMNS))


def derived_lines(summary: DataFrame) -> DataFrame:
    """Gross margin, contribution margin, EBITDA and net income per statement group.

    An absent profit type counts 0.  One conditional aggregation, then an unpivot.
    """
    def part(name: str):
        return F.coalesce(F.sum(F.when(F.col("ProfitType") == name, F.col("AmountDisplay"))),
                          F.lit(0).cast(MONEY))

    parts = summary.groupBy(*STATEMENT_KEYS).agg(*[
        part(n).alias(a) for n, a in [
            (SALES, "s"), (COGS, "c"), (DIRECT, "d"), (OTHER_OPERATING_REVENUE, "o"),
            (OVERHEADS, "h"), (OTHER_INCOME, "i"), (OTHER_EXPENSE, "e")]])
    gm = F.col("s") - F.col("c")
    cm = gm - F.col("d") + F.col("o")
    ebitda = cm - F.col("h")
    net = ebitda + F.col("i") - F.col("e")
    lines = F.array(*[
        F.struct(F.lit(name).alias("ProfitType"), value.cast(MONEY).alias("AmountDisplay"))
        for name, value in [("Gross Margin", gm), ("Contribution Margin", cm),
                            ("EBITDA", ebitda), ("Net Income", net)]])
    return (parts.select(*STATEMENT_KEYS, F.inline(lines)).select(*SUMMARY_COLUMNS))


def income_statement(summary: DataFrame) -> DataFrame:
    """Profit-type rows plus the four derived lines, from one pass over the summary.

    Each statement group gathers its profit-type rows (one per profit type, so a
    small, bounded list) and the conditional sums the derived lines need, then emits
    both sets of rows.
    """
    def part(name: str):
        return F.coalesce(F.sum(F.when(F.col("ProfitType") == name, F.col("AmountDisplay"))),
                          F.lit(0).cast(MONEY))

    grouped = summary.groupBy(*STATEMENT_KEYS).agg(
        F.collect_list(F.struct("ProfitType", "AmountDisplay")).alias("_rows"),
        *[part(n).alias(a) for n, a in [
            (SALES, "s"), (COGS, "c"), (DIRECT, "d"), (OTHER_OPERATING_REVENUE, "o"),
            (OVERHEADS, "h"), (OTHER_INCOME, "i"), (OTHER_EXPENSE, "e")]])
    gm = F.col("s") - F.col("c")
    cm = gm - F.col("d") + F.col("o")
    ebitda = cm - F.col("h")
    net = ebitda + F.col("i") - F.col("e")
    derived = F.array(*[
        F.struct(F.lit(name).alias("ProfitType"), value.cast(MONEY).alias("AmountDisplay"))
        for name, value in [("Gross Margin", gm), ("Contribution Margin", cm),
                            ("EBITDA", ebitda), ("Net Income", net)]])
    return (grouped.select(*STATEMENT_KEYS, F.inline(F.concat(F.col("_rows"), derived)))
            .select(*SUMMARY_COLUMNS))


def variance_to_date(statement: DataFrame) -> DataFrame:
    """Budget beside actual for every statement line, for the month and the fiscal year so far.

    A side without a row counts 0; months without any row get none, but later months include
    them.  The running sums see the months of one line and year only, twelve at most.
    """
    line = ["FiscalYear", "Location", "Pillar", "ProfitType"]

    def side(data_type: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("DataType") == data_type, F.col("AmountDisplay"))), F.lit(0)).cast(MONEY)

    months = F.array(*[F.lit(month) for month in BUDGET_MONTHS])
    so_far = Window.partitionBy(*line).orderBy(F.array_position(months, F.col("Month"))).rowsBetween(Window.unboundedPreceding, 0)
    sides = (statement.groupBy(*line, "Month").agg(side("Budget").alias("Budget"), side("Actual").alias("Actual"))
             .withColumn("Variance", (F.col("Actual") - F.col("Budget")).cast(MONEY)))
    return sides.select("FiscalYear", "Month", "Location", "Pillar", "ProfitType", "Budget", "Actual", "Variance",
                        *[F.sum(name).over(so_far).cast(MONEY).alias(f"{name}ToDate") for name in ("Budget", "Actual", "Variance")])


def pillar_grain_violations(budget_actual: DataFrame) -> DataFrame:
    """Groups of (fiscal month, location, data type) carrying more than one pillar."""
    return (budget_actual.groupBy("FiscalYear", "Month", "Location", "DataType")
            .agg(F.count_distinct("Pillar").alias("pillars"))
            .where(F.col("pillars") > 1))
