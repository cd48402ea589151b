"""Budget and income-statement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import budget, summary
from ledgerlake.plans.common import Lake
from ledgerlake.sources import sinks


class BudgetLake(Lake):
    """Adds the long budget and the budget-actual stack to the shared inputs."""

    @property
    def budget_long(self) -> DataFrame:
        return budget.budget_long(self.table("budget_wide"), self.table("entity_records"), self.rules)

    @property
    def budget_actual(self) -> DataFrame:
        return budget.budget_vs_actual(self.budget_long, self.monthly_actuals)

    @property
    def profit_type_summary(self) -> DataFrame:
        return summary.profit_type_summary(self.budget_actual, self.accounts)


def budget_long(spark: SparkSession, root: str) -> DataFrame:
    """Wide budget sheets as long CAD rows with account ids and pillars."""
    return BudgetLake(spark, root).budget_long


def legacy_budget(spark: SparkSession, root: str, year: int = 2025, excluded_location: str = "Shop") -> DataFrame:
    """An earlier year's finished budget by today's locations."""
    lk = BudgetLake(spark, root)
    return budget.restated_budget(lk.budget_long.where(F.col("FiscalYear") == year), lk.rules, excluded_location)


def budget_commodity(spark: SparkSession, root: str) -> DataFrame:
    """Long budget rows with the commodity of their account label."""
    lk = BudgetLake(spark, root)
    return budget.budget_commodity(lk.table("budget_wide"), lk.table("entity_records"), lk.rules)


def budget_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Budget rows stacked with actual rows."""
    return BudgetLake(spark, root).budget_actual


def unmapped_budget_report(spark: SparkSession, root: str) -> DataFrame:
    """Positive budget amounts whose account could not be mapped."""
    return budget.unmapped_budget_report(BudgetLake(spark, root).budget_long)


def budget_actual_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Locations found in budgets only, or in actuals only."""
    lk = BudgetLake(spark, root)
    return budget.location_coverage(lk.budget_long, lk.monthly_actuals, "budget_only", "actual_only")


def profit_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Budget and actual sums by fiscal month, location, pillar and profit type."""
    return BudgetLake(spark, root).profit_type_summary


def income_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income statement by location with the derived margin lines."""
    return summary.income_statement(BudgetLake(spark, root).profit_type_summary)


def budget_variance_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Budget beside actual per statement line, for the month and the fiscal year so far."""
    return summary.variance_to_date(income_statement(spark, root))


def summary_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Budget-actual groups that more than one pillar would split."""
    return summary.pillar_grain_violations(BudgetLake(spark, root).budget_actual)


def write_budget_and_statement(spark: SparkSession, root: str, out: str) -> None:
    """Production run: write the budget-actual table and the income statement, each
    with one extract per pillar dashboard; fails if a location has several pillars."""
    from ledgerlake.operators.finance import dashboard_extracts

    lk = BudgetLake(spark, root)
    if summary.pillar_grain_violations(lk.budget_actual).limit(1).count():
        raise ValueError("a location maps to more than one pillar in the budget-actual table")
    ba = lk.budget_actual
    sinks.write_table(ba, f"{out}/budget_actual")
    sinks.write_fanout(dashboard_extracts(ba), f"{out}/dashboards/budget_actual")
    statement = summary.income_statement(lk.profit_type_summary)
    sinks.write_table(statement, f"{out}/income_statement")
    sinks.write_fanout(dashboard_extracts(statement.where(F.col("Pillar").isNotNull())),
                       f"{out}/dashboards/income_statement")
