"""What is owned and owed: month-end balances, open customer and vendor items, cash ahead."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, RATE, prefixed
from ledgerlake.sources.rules import Rules

#: Names of the aging columns, with the most days past due that each holds.
AGING = {"NotDue": 0, "Days1To30": 30, "Days31To60": 60, "Days61To90": 90, "Days91Up": None}


def month_end_balances(converted: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Movement and balance of each corp's balance sheet categories for every month.

    Rows are added up by month first; months without rows are then filled in, from the group's
    first month to that of ``as_of``, so the running sum goes over months and not ledger rows.
    """
    group = ["Corp", "ProfitType", "Category"]
    sheet = accounts.where(F.col("AccountingType") == "Balance Sheet").select("AccID", "ProfitType", "Category")
    monthly = (converted.where((F.col("Report") == "GL") & (F.col("TransactionDate") <= F.lit(as_of)))
               .join(sheet, "AccID").groupBy(*group, F.last_day("TransactionDate").alias("MonthEnd"))
               .agg(F.sum("AmountCAD").alias("amount")))
    ordered = Window.partitionBy(*group).orderBy("MonthEnd")
    following = F.coalesce(F.lead("MonthEnd").over(ordered), F.add_months(F.last_day(F.lit(as_of)), 1))
    balance = F.sum("amount").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    gap = F.greatest(F.months_between(F.trunc("following", "month"), F.trunc("MonthEnd", "month")).cast("int") - 1, F.lit(0))
    return (monthly.withColumn("following", following).withColumn("Balance", balance.cast(MONEY))
            .select(*group, "MonthEnd", "amount", "Balance", F.explode(F.sequence(F.lit(0), gap)).alias("later"))
            .select(*group, F.last_day(F.add_months("MonthEnd", F.col("later"))).alias("MonthEnd"),
                    F.when(F.col("later") == 0, F.coalesce("amount", F.lit(0))).otherwise(0).cast(MONEY).alias("Movement"),
                    F.coalesce("Balance", F.lit(0)).cast(MONEY).alias("Balance")))


def open_items(documents: DataFrame, entities: tuple[str, ...], rules: Rules, as_of: dt.date) -> DataFrame:
    """Documents that are still owed, in CAD; credit memos are negative.

    Identical repeated documents count once.  ``due`` is the due date, or else the document's own.
    """
    owed = documents.where(F.col("entity").isin(*entities) & (F.col("TxnDate") <= F.lit(as_of)) & (F.col("Balance") > 0)).distinct()
    signed = F.when(F.col("entity") == "CreditMemo", -F.col("Balance")).otherwise(F.col("Balance"))
    rate = F.when(F.col("Corp").isin(rules.us_corps), F.lit(Decimal(rules.stored_rate)).cast(RATE)).otherwise(F.lit(1).cast(RATE))
    return owed.select("Corp", prefixed("Corp", "CustomerRef.value").alias("CustomerID"),
                       F.coalesce("DueDate", "TxnDate").alias("due"), (signed * rate).cast(MONEY).alias("amount"))


def _sum_where(test: Column) -> Column:
    return F.coalesce(F.sum(F.when(test, F.col("amount"))), F.lit(0)).cast(MONEY)


def receivables_aging(items: DataFrame, customers: DataFrame, report_date: dt.date) -> DataFrame:
    """What each customer owes by days past due; items without a customer form one row per corp."""
    past, buckets, above = F.datediff(F.lit(report_date), "due"), [], None
    for name, most in AGING.items():
        test = F.lit(True) if above is None else past > above
        buckets.append(_sum_where(test if most is None else test & (past <= most)).alias(name))
        above = most
    owed = items.groupBy("Corp", "CustomerID").agg(*buckets, _sum_where(F.lit(True)).alias("Total"))
    return owed.join(customers.select("CustomerID", F.col("Name").alias("Customer")), "CustomerID", "left").select(
        "Corp", "CustomerID", "Customer", *AGING, "Total")


def cash_outlook(receivables: DataFrame, payables: DataFrame, bank_rows: DataFrame, corps: DataFrame,
                 as_of: dt.date, weeks: int = 13) -> DataFrame:
    """Each corp's bank balance week by week, from what is due in and out.

    ``corps`` has one row per Corp to report on.  Overdue items fall into week 1, later ones
    than the last week are left out.  Only weekly sums are put in order.
    """
    week = F.greatest(F.ceil(F.datediff("due", F.lit(as_of)) / 7), F.lit(1)).cast("int")

    def weekly(items: DataFrame, name: str) -> DataFrame:
        return items.groupBy("Corp", week.alias("Week")).agg(F.sum("amount").alias(name))

    opening = bank_rows.where(F.col("TransactionDate") <= F.lit(as_of)).groupBy("Corp").agg(F.sum("AmountCAD").alias("start"))
    so_far = Window.partitionBy("Corp").orderBy("Week").rowsBetween(Window.unboundedPreceding, 0)
    flows = (corps.select("Corp", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("Week"))
             .join(weekly(receivables, "Inflow"), ["Corp", "Week"], "left").join(weekly(payables, "Outflow"), ["Corp", "Week"], "left")
             .join(opening, "Corp", "left").na.fill(0, ["Inflow", "Outflow", "start"]))
    closing = F.col("start") + F.sum(F.col("Inflow") - F.col("Outflow")).over(so_far)
    return flows.withColumn("Closing", closing).select(
        "Corp", "Week", F.date_add(F.lit(as_of), F.col("Week") * 7).alias("WeekEnd"),
        (F.col("Closing") - F.col("Inflow") + F.col("Outflow")).cast(MONEY).alias("Opening"),
        F.col("Inflow").cast(MONEY).alias("Inflow"), F.col("Outflow").cast(MONEY).alias("Outflow"), F.col("Closing").cast(MONEY).alias("Closing"))
