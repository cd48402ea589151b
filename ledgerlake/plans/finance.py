"""Finance jobs: converted ledger, classified gold P&L, accounts and actuals.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; the ``write_*`` jobs add the checks and writes of a production run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import deliveries, finance, fx, ledger, overrides, quality
from ledgerlake.plans.common import RUN_DATE, Lake
from ledgerlake.sources import sinks
from ledgerlake.sources.sinks import stored


def location_pillars(spark: SparkSession, root: str) -> DataFrame:
    """Standardized location and pillar of every P&L location per corp."""
    lk = Lake(spark, root)
    return finance.location_pillars(lk.table("ledger_detail"), lk.rules)


def ledger_sign_fx(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with sign-adjusted amount, CAD amount, country and rate."""
    return Lake(spark, root).ledger_sign_fx


def ledger_fx_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exchange rate on the converted ledger (one row when consistent)."""
    return ledger.fx_rate_counts(Lake(spark, root).ledger_sign_fx)


def gold_finance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The classified gold P&L."""
    return Lake(spark, root).gold_ledger


def gold_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with their commodity."""
    lk = Lake(spark, root)
    return finance.gold_accounts(lk.accounts, lk.rules)


def monthly_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Display-signed P&L sums by location, account, fiscal year and month."""
    return Lake(spark, root).monthly_actuals


def dashboard_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The gold P&L fanned out to the pillar dashboards."""
    return finance.dashboard_extracts(Lake(spark, root).gold_ledger)


def write_finance(spark: SparkSession, root: str, out: str) -> None:
    """Production run: write the corrected gold P&L, accounts, the actuals summed from it and
    one extract folder per dashboard.  Rows with differing rates fail the run before any
    table is replaced."""
    lk = Lake(spark, root)
    watched, check_rates = ledger.watch_rates(lk.corrected_ledger)
    gold = stored(watched)
    check_rates()
    sinks.write_table(gold, f"{out}/gold_pl")
    sinks.write_table(finance.gold_accounts(lk.accounts, lk.rules), f"{out}/gold_accounts")
    sinks.write_table(finance.monthly_sum(gold, lk.rules), f"{out}/actuals")
    sinks.write_fanout(finance.dashboard_extracts(gold), f"{out}/dashboards/gold_pl")


def fx_rate_select(spark: SparkSession, root: str) -> DataFrame:
    """The USD to CAD rate chosen from landed provider quotes."""
    lk = Lake(spark, root)
    return fx.fx_rate_select(lk.table("fx_quotes"), lk.rules)


def fx_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """The USD to CAD rate chosen for every day since the first quote."""
    lk = Lake(spark, root)
    return fx.fx_rate_history(lk.table("fx_quotes"), lk.rules)


def fx_effect_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How the US corps' months change when each row takes its own day's rate."""
    lk = Lake(spark, root)
    return ledger.rate_effect(lk.ledger_sign_fx, fx.fx_rate_history(lk.table("fx_quotes"), lk.rules), lk.rules)


def ledger_record_overrides(spark: SparkSession, root: str) -> DataFrame:
    """The gold P&L with finance's ordered corrections of location, pillar and corp."""
    return Lake(spark, root).corrected_ledger


def uncovered_ledger_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ledger locations that no pillar rule covers."""
    return overrides.uncovered_locations(Lake(spark, root).gold_ledger)


def delivery_loads(spark: SparkSession, root: str) -> DataFrame:
    """Grain loads of all locations, typed."""
    return deliveries.delivery_loads(Lake(spark, root).table("delivery_loads"))


def write_delivery_loads(spark: SparkSession, root: str, out: str, as_of: dt.date = RUN_DATE) -> None:
    """Production run: the loads as the snapshot of the run's month, replaced by a rerun."""
    sinks.write_snapshot(delivery_loads(spark, root), f"{out}/delivery_loads", sinks.monthly_snapshot_date(as_of))


def reporting_windows(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Ledger dates tagged with quarter, time-refresh window and bank lookback year."""
    return quality.reporting_windows(Lake(spark, root).table("ledger_detail"), as_of)
