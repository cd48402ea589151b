"""Shared inputs of the jobs: the table root, its rules and the conformed building blocks."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import entities, finance, hierarchy, ledger, overrides
from ledgerlake.sources.rules import OverrideRule, Rules, load_overrides, load_rules
from ledgerlake.sources.sinks import stored
from ledgerlake.sources.tables import read_table


# Reporting date the jobs run for when none is given.
RUN_DATE = dt.date(2026, 12, 31)


class Lake:
    """Tables under one root folder plus the building blocks most jobs share.

    A property is worked out when a job first asks for it.  Results that several joins or
    jobs share (the accounts, report leaves) are then written once and read back; all
    others are lazy.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if rules is not None:
            self.__dict__["rules"] = rules

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def overrides(self, job: str) -> list[OverrideRule]:
        return load_overrides(self.spark, self.root, job)

    @cached_property
    def rules(self) -> Rules:
        return load_rules(self.spark, self.root)

    # --- accounting building blocks ------------------------------------------------

    @cached_property
    def account_classification(self) -> DataFrame:
        return hierarchy.account_classification(self.table("account_outline"), self.rules)

    @cached_property
    def accounts(self) -> DataFrame:
        """The account dimension, written once for a job and read back.

        It is small and fixed in size but joins several facts.  Materializing it gives
        Spark's planner its real size, so the broadcast threshold (Spark's own size
        check) plans every fact lookup on it as a broadcast join, and a chart too large
        for the threshold falls back to a shuffle join by itself.  Every job starts from
        the tables as they are then.
        """
        return stored(entities.silver_accounts(self.table("entity_records"), self.account_classification))

    @cached_property
    def ledger_detail(self) -> DataFrame:
        return self.table("ledger_detail")

    @cached_property
    def ledger_sign_fx(self) -> DataFrame:
        return ledger.ledger_sign_fx(self.ledger_detail, self.table("entity_records"), self.rules)

    @cached_property
    def gold_ledger(self) -> DataFrame:
        return finance.gold_finance_ledger(self.ledger_sign_fx, self.accounts, self.rules)

    @cached_property
    def corrected_ledger(self) -> DataFrame:
        """The gold P&L after finance's ordered corrections."""
        return overrides.override_ledger(self.gold_ledger, self.overrides("ledger"))

    @cached_property
    def monthly_actuals(self) -> DataFrame:
        return finance.monthly_sum(self.gold_ledger, self.rules)


def lake(spark: SparkSession, root: str) -> Lake:
    return Lake(spark, root)
