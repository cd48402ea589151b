"""Jobs on what is owned and owed: balances, receivables and the cash ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import balances, entities
from ledgerlake.plans.common import RUN_DATE, Lake


def month_end_balances(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """What each corp owned and owed at every month end, by balance sheet category."""
    lk = Lake(spark, root)
    return balances.month_end_balances(lk.ledger_sign_fx, lk.accounts, as_of)


def receivables_aging(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """What each customer still owes, by days past due."""
    lk = Lake(spark, root)
    items = balances.open_items(lk.table("txn_documents"), ("Invoice", "CreditMemo"), lk.rules, as_of)
    return balances.receivables_aging(items, entities.silver_customers(lk.table("entity_records")), as_of)


def cash_outlook(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Each corp's bank balance over the next 13 weeks."""
    lk = Lake(spark, root)
    documents = lk.table("txn_documents")
    banks = lk.table("entity_records").where("entity = 'Account' AND AccountType = 'Bank'").select(
        F.concat("Corp", "Id").alias("AccID")).distinct()
    rows = lk.ledger_sign_fx.where(F.col("Report") == "GL").join(banks, "AccID", "left_semi")
    corps = spark.createDataFrame([(corp,) for corp in lk.rules.mapping("country")], "Corp string")
    return balances.cash_outlook(balances.open_items(documents, ("Invoice", "CreditMemo"), lk.rules, as_of),
                                 balances.open_items(documents, ("Bill",), lk.rules, as_of), rows, corps, as_of)
