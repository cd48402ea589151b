"""Finance from freshly landed reports to the income statement, in one run."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import finance, ledger, summary
from ledgerlake.plans.accounting import StagedMerge, ledger_merge_by_cutoff
from ledgerlake.plans.budget import BudgetLake
from ledgerlake.plans.common import RUN_DATE
from ledgerlake.sources import sinks
from ledgerlake.sources.sinks import stored


class FreshLake(BudgetLake):
    """The shared inputs over a merged ledger, with actuals summed from corrected rows."""

    def __init__(self, spark: SparkSession, root: str, merged: DataFrame):
        super().__init__(spark, root)
        self.__dict__["ledger_detail"] = merged

    @cached_property
    def monthly_actuals(self) -> DataFrame:
        return finance.monthly_sum(self.corrected_ledger, self.rules)


def finance_refresh(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The income statement worked out from the ledger merged with the latest light load."""
    fresh = FreshLake(spark, root, ledger_merge_by_cutoff(spark, root, as_of))
    return summary.income_statement(fresh.profit_type_summary)


def write_finance_refresh(spark: SparkSession, root: str, store_path: str, out: str, as_of: dt.date = RUN_DATE) -> None:
    """Production run: merge landed reports into the stored ledger and write the finance tables.

    The merged quarters, gold P&L, budget-actual table and statement are staged first.  Only
    when every check has passed are stored tables replaced, so a run that fails a check leaves
    them as they were: the batch must have the store's columns, all rows one exchange rate,
    and each location one pillar.
    """
    merge = StagedMerge.of(spark, root, store_path, as_of)
    fresh = FreshLake(spark, root, merge.merged().drop("Quarter"))
    watched, check_rates = ledger.watch_rates(fresh.corrected_ledger)
    gold = stored(watched)
    check_rates()
    fresh.__dict__["corrected_ledger"] = gold
    both = stored(fresh.budget_actual)
    if not summary.pillar_grain_violations(both).isEmpty():
        raise ValueError("a location has more than one pillar in the budget-actual table")
    statement = stored(summary.income_statement(summary.profit_type_summary(both, fresh.accounts)))
    merge.publish()
    sinks.write_table(gold, f"{out}/gold_pl")
    sinks.write_table(both.where("DataType = 'Actual'"), f"{out}/actuals")
    sinks.write_table(statement, f"{out}/income_statement")
    sinks.write_fanout(finance.dashboard_extracts(gold), f"{out}/dashboards/gold_pl")
    sinks.write_fanout(finance.dashboard_extracts(statement), f"{out}/dashboards/income_statement")
