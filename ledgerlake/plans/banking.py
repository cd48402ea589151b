"""Weekly banking jobs: bank movements and the accounts that explain them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import banking, overrides
from ledgerlake.plans.common import RUN_DATE, Lake
from ledgerlake.sources import sinks


def txn_account_map(spark: SparkSession, root: str) -> DataFrame:
    """One activity account per transaction id."""
    lk = Lake(spark, root)
    return banking.txn_account_map(lk.table("txn_documents"), lk.table("entity_records"))


def bank_activity(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The last year of bank movements with bank attributes."""
    lk = Lake(spark, root)
    return banking.bank_activity(lk.table("ledger_detail"), lk.table("entity_records"), as_of)


def bank_activity_match(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Bank movements tied to their activity accounts."""
    lk = Lake(spark, root)
    activity = banking.bank_activity(lk.table("ledger_detail"), lk.table("entity_records"), as_of)
    txn_map = banking.txn_account_map(lk.table("txn_documents"), lk.table("entity_records"))
    return banking.bank_activity_match(activity, txn_map)


def bank_category_overrides(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Bank movements with account, category and profit type of what caused them."""
    lk = Lake(spark, root)
    return overrides.categorize_bank_activity(bank_activity_match(spark, root, as_of), lk.accounts, lk.overrides("bank"))


def weekly_cash_flow(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Inflow and outflow of each bank account per week and category."""
    return banking.weekly_cash_flow(bank_category_overrides(spark, root, as_of))


def unmatched_bank_report(spark: SparkSession, root: str) -> DataFrame:
    """Count of unexplained bank movements per transaction type."""
    return banking.unmatched_bank_report(bank_activity_match(spark, root))


def write_weekly_bank(spark: SparkSession, root: str, out: str, as_of: dt.date = RUN_DATE) -> None:
    matched = bank_activity_match(spark, root, as_of)
    sinks.write_table(bank_category_overrides(spark, root, as_of), f"{out}/weekly_bank")
    sinks.write_table(banking.unmatched_bank_report(matched), f"{out}/weekly_bank_unmatched")
