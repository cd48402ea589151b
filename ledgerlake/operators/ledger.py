"""Stored ledger detail: sign adjustment, currency conversion and merges.

The ledger is the largest table.  Everything here is a narrow projection over it plus
lookups into the account dimension (fixed size, broadcast by Spark's size check); the
only exchanges are the per-report cut-off aggregate of a merge (one row per report,
broadcast back) and the final write.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, RATE, fiscal_year, month_name, prefixed, sql_map
from ledgerlake.sources.rules import Rules
from ledgerlake.sources.tables import LEDGER_COLUMNS

# Account types whose amounts are negated so that costs carry the sign of income.
NEGATED_ACCOUNT_TYPES = ("Expense", "Cost of Goods Sold", "Other Expense")

SIGN_FX_COLUMNS = LEDGER_COLUMNS + ["Country", "AmountAdj", "AmountCAD", "FXRate"]


def account_types(entity_records: DataFrame) -> DataFrame:
    """``AccID -> AccountType`` from the landed account records."""
    return (entity_records.where(F.col("entity") == "Account")
            .select(prefixed("Corp", "Id").alias("AccID"), "AccountType"))


def sign_adjust(ledger: DataFrame, entity_records: DataFrame) -> DataFrame:
    """``AmountAdj``: the amount (NULL as 0), negated on expense-type accounts.

    Accounts missing from the dimension are not negated.  The lookup is a left join to
    the distinct negated account ids, so it can never add rows.
    """
    negated = (account_types(entity_records)
               .where(F.col("AccountType").isin(*NEGATED_ACCOUNT_TYPES))
               .select("AccID", F.lit(True).alias("_negate")).distinct())
    amount = F.coalesce(F.col("Amount"), F.lit(0).cast(MONEY))
    return (ledger.join(negated, "AccID", "left")
            .withColumn("AmountAdj", F.when(F.col("_negate"), -amount).otherwise(amount).cast(MONEY))
            .drop("_negate"))


def fx_convert(df: DataFrame, rules: Rules, rate: Decimal | None = None,
               amount: str = "AmountAdj") -> DataFrame:
    """Stamp ``Country`` and ``FXRate``; ``AmountCAD`` = amount x rate for US corps."""
    fx = F.lit(Decimal(rate if rate is not None else rules.stored_rate)).cast(RATE)
    is_us = F.col("Corp").isin(rules.us_corps)
    return df.select(
        "*",
        F.expr(f"try_element_at({sql_map(rules.mapping('country'))}, `Corp`)" if rules.mapping("country")
               else "CAST(NULL AS STRING)").alias("Country"),
        F.when(is_us, (F.col(amount) * fx).cast(MONEY)).otherwise(F.col(amount)).alias("AmountCAD"),
        fx.alias("FXRate"),
    )


def ledger_sign_fx(ledger: DataFrame, entity_records: DataFrame, rules: Rules,
                   rate: Decimal | None = None) -> DataFrame:
    """Every stored ledger row with its sign-adjusted and CAD amounts, country and rate."""
    out = fx_convert(sign_adjust(ledger, entity_records), rules, rate)
    return out.select(*SIGN_FX_COLUMNS)


def fx_rate_counts(converted: DataFrame) -> DataFrame:
    """Rows per distinct ``FXRate``; a consistent ledger gives exactly one row."""
    return converted.groupBy("FXRate").agg(F.count(F.lit(1)).alias("rows"))


def watch_rates(converted: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """``converted`` and a check to call once it has been written.

    The write itself gathers the rates it meets, so no extra pass is needed; the check fails
    if they differ.
    """
    seen = Observation()
    watched = converted.observe(seen, F.min("FXRate").alias("low"), F.max("FXRate").alias("high"))

    def check() -> None:
        if seen.get["low"] != seen.get["high"]:
            raise ValueError(f"ledger carries more than one FXRate: {seen.get['low']} to {seen.get['high']}")

    return watched, check


def check_same_columns(store: DataFrame, batch: DataFrame) -> None:
    if set(store.columns) != set(batch.columns):
        raise ValueError(
            f"batch columns differ from the store: {sorted(set(store.columns) ^ set(batch.columns))}")


def merge_by_cutoff(store: DataFrame, batch: DataFrame, keys: tuple[str, ...] = ("Report",),
                    date_col: str = "TransactionDate") -> DataFrame:
    """Replace stored rows from the batch's earliest date on, per ``keys`` group.

    For every key group present in the batch, stored rows dated strictly before the
    group's earliest batch date are kept and all batch rows of the group are added.
    Groups absent from the batch keep their stored rows.  The cut-off table has one row
    per group, so it is broadcast and stored rows stay where they are.
    """
    check_same_columns(store, batch)
    keys = list(keys)
    cutoff = batch.groupBy(*keys).agg(F.min(date_col).alias("_cutoff"))
    kept = (store.join(F.broadcast(cutoff), keys, "left")
            .where(F.col("_cutoff").isNull() | (F.col(date_col) < F.col("_cutoff")))
            .select(*store.columns))
    return kept.unionByName(batch.select(*store.columns))


def quarter(date: str = "TransactionDate") -> Column:
    """First day of the date's calendar quarter: how the stored ledger is partitioned."""
    return F.trunc(date, "quarter")


def changed_quarters(store: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored rows that a merge leaves alone, those it can change, and what replaces these.

    ``store`` has the batch's columns and ``Quarter``.  Per report only the quarters from the
    batch's earliest date on, and undated rows, can change; the bounds are literals, so Spark
    prunes the other partitions.  The first and last frames make up :func:`merge_by_cutoff`.
    """
    check_same_columns(store.drop("Quarter"), batch)
    cutoffs = batch.groupBy("Report").agg(F.min("TransactionDate").alias("first")).collect()  # a row for each report
    touched = F.lit(False)
    for cutoff in cutoffs:
        later = F.lit(False) if cutoff["first"] is None else F.col("Quarter") >= F.trunc(F.lit(cutoff["first"]), "quarter")
        touched = touched | ((F.col("Report") == cutoff.Report) & (later | F.col("Quarter").isNull()))
    old, kept = store.where(touched), store.where(~F.coalesce(touched, F.lit(False)))
    return kept, old, merge_by_cutoff(old.drop("Quarter"), batch).withColumn("Quarter", quarter())


def reconcile(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows and amounts per corp, report and quarter on both sides, and the rows that only one has.

    Rows are copies if corp, report, date, transaction, account and amount agree.  Copies are
    counted, so a row stored three times and landed once gives two that are only stored.
    """
    copy = ["Corp", "Report", "TransactionDate", "TransactionID_partial", "AccID", "Amount"]
    both = stored.select(*copy, F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        landed.select(*copy, F.lit(0).alias("s"), F.lit(1).alias("l")))
    counted = both.groupBy(*copy).agg(F.sum("s").alias("s"), F.sum("l").alias("l"))

    def amount(count: str) -> Column:
        return F.coalesce(F.sum(F.col("Amount") * F.col(count).cast("decimal(18,0)")), F.lit(0)).cast(MONEY)

    return counted.groupBy("Corp", "Report", quarter().alias("QuarterStart")).agg(
        F.sum("s").alias("StoredRows"), F.sum("l").alias("LandedRows"),
        amount("s").alias("StoredAmount"), amount("l").alias("LandedAmount"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).alias("OnlyStored"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).alias("OnlyLanded"))


def rate_effect(converted: DataFrame, history: DataFrame, rules: Rules) -> DataFrame:
    """Monthly P&L of the US corps in USD, at the stored rate and at each row's own day's rate.

    ``history`` has one ``rate`` for each ``day``.  Earlier dates take the stored rate, later
    ones the last day's.  Rows are added up per corp and day before they meet the rates, so
    the ledger is not joined; sums are exact and rounded once.
    """
    daily = (converted.where((F.col("Report") == "PL") & (F.col("Country") == "US"))
             .groupBy("Corp", "TransactionDate").agg(F.sum("AmountAdj").cast("decimal(25,4)").alias("amount")))
    last = history.agg(F.max("day").alias("last_day"))  # one row
    rated = (daily.join(F.broadcast(last)).withColumn("day", F.least("TransactionDate", "last_day"))
             .join(history.select("day", "rate"), "day", "left"))
    stored_rate = F.lit(Decimal(rules.stored_rate)).cast(RATE)
    one, own = F.sum(F.col("amount") * stored_rate), F.sum(F.col("amount") * F.coalesce("rate", stored_rate))
    return rated.groupBy("Corp", fiscal_year("TransactionDate").alias("FiscalYear"), month_name("TransactionDate").alias("Month")).agg(
        F.sum("amount").cast(MONEY).alias("AmountUSD"), one.cast(MONEY).alias("AmountOneRate"),
        own.cast(MONEY).alias("AmountDayRate"), (own - one).cast(MONEY).alias("FXEffect"))
