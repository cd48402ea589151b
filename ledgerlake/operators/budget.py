"""Budgets: wide monthly sheets to long CAD rows, and their comparison with actuals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.classify import commodity, pillar
from ledgerlake.functions.columns import MONEY, RATE, null_if_text_none, prefixed, remap_sql, strip_blanks_sql
from ledgerlake.operators.finance import BUDGET_ACTUAL_COLUMNS
from ledgerlake.sources.rules import Rules
from ledgerlake.sources.tables import BUDGET_MONTHS


def account_number_to_id(entity_records: DataFrame) -> DataFrame:
    """``AccNum -> AccID``: the active account with that number and the smallest id."""
    accounts = (entity_records
                .where((F.col("entity") == "Account") & F.col("Active"))
                .select(prefixed("Corp", null_if_text_none("AcctNum")).alias("AccNum"),
                        prefixed("Corp", "Id").alias("AccID"),
                        F.col("Id").cast("long").alias("_id_no"))
                .where(F.col("AccNum").isNotNull()))
    return accounts.groupBy("AccNum").agg(
        F.min_by("AccID", F.struct("_id_no", "AccID")).alias("AccID"))


def budget_rows(budget_wide: DataFrame, entity_records: DataFrame, rules: Rules,
                rate: Decimal | None = None) -> DataFrame:
    """Long budget rows, keeping the sheet's ``Account`` label for later classification.

    One row per sheet row and month whose amount is neither NULL nor zero.
    """
    months = [m for m in BUDGET_MONTHS if m in budget_wide.columns]
    long = (budget_wide
            .unpivot(["source_file", "Currency", "Location", "Account"], months, "Month", "amount")
            .where(F.col("amount").isNotNull() & (F.col("amount") != 0)))
    fx = F.lit(Decimal(rate if rate is not None else rules.stored_rate)).cast(RATE)
    is_usd = F.col("Currency") == "USD"
    acc_num = "concat(split_part(`Account`, ' ', 1), split_part(`Account`, ' ', 2))"
    location = strip_blanks_sql(remap_sql("`Location`", rules.mapping("location.budgets")))
    shaped = long.select(
        F.expr(location).alias("Location"),
        F.expr(remap_sql(acc_num, rules.mapping("accnum_reroute"))).alias("AccNum"),
        F.regexp_extract("source_file", r"(\d+)", 1).cast("int").alias("FiscalYear"),
        "Month",
        F.lit("Budget").alias("DataType"),
        F.when(is_usd, (F.col("amount") * fx).cast(MONEY)).otherwise(F.col("amount").cast(MONEY)).alias("AmountCAD"),
        F.when(is_usd, fx).otherwise(F.lit(1).cast(RATE)).alias("FXRate"),
        "Account",
    )
    mapped = (shaped.join(account_number_to_id(entity_records), "AccNum", "left")
              .withColumn("AccID", F.coalesce("AccID", F.lit("Unsuccessful"))))
    return mapped.withColumn("Pillar", pillar("Location", rules))


def budget_long(budget_wide: DataFrame, entity_records: DataFrame, rules: Rules) -> DataFrame:
    return budget_rows(budget_wide, entity_records, rules).select(*BUDGET_ACTUAL_COLUMNS)


def restated_budget(finished: DataFrame, rules: Rules, excluded_location: str) -> DataFrame:
    """A finished budget with today's locations and pillars, to stack with current ones.

    Rows of ``excluded_location``, as the budget itself names it, are left out.  Amounts are in
    CAD already, so they carry no rate.
    """
    today = remap_sql(remap_sql("`Location`", rules.mapping("location.budgets")), rules.mapping("location.ledger"))
    kept = finished.where(~F.col("Location").eqNullSafe(excluded_location)).withColumn("Location", F.expr(today))
    return (kept.withColumn("FXRate", F.lit(None).cast(RATE)).withColumn("Pillar", pillar("Location", rules))
            .select(*BUDGET_ACTUAL_COLUMNS))


def budget_commodity(budget_wide: DataFrame, entity_records: DataFrame, rules: Rules) -> DataFrame:
    """Long budget rows with the commodity named from the sheet's account label."""
    rows = budget_rows(budget_wide, entity_records, rules)
    return rows.select(*BUDGET_ACTUAL_COLUMNS, "Account",
                       commodity("Account", rules, for_budget=True).alias("Commodity"))


def budget_vs_actual(budget: DataFrame, actuals: DataFrame) -> DataFrame:
    """Budget rows stacked on actual rows; ``DataType`` tells them apart."""
    return budget.select(*BUDGET_ACTUAL_COLUMNS).unionByName(actuals.select(*BUDGET_ACTUAL_COLUMNS))


def unmapped_budget_report(budget: DataFrame) -> DataFrame:
    """Positive budget amounts whose account number matched no active account."""
    return (budget.where((F.col("AccID") == "Unsuccessful") & (F.col("AmountCAD") > 0))
            .groupBy("Location", "FiscalYear", "AccNum")
            .agg(F.sum("AmountCAD").cast(MONEY).alias("AmountCAD")))


def location_coverage(left: DataFrame, right: DataFrame, left_side: str, right_side: str,
                      column: str = "Location") -> DataFrame:
    """Values of ``column`` found on one side only, tagged with the side that has them."""
    a = left.where(F.col(column).isNotNull()).select(column).distinct()
    b = right.where(F.col(column).isNotNull()).select(column).distinct()
    return (a.join(b, column, "left_anti").withColumn("side", F.lit(left_side))
            .unionByName(b.join(a, column, "left_anti").withColumn("side", F.lit(right_side))))
