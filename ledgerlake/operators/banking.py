"""Bank activity explained: each bank movement tied to the account that caused it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, first_match, prefixed, week_monday
from ledgerlake.operators import entities

# Candidate sources of a transaction's activity account, best first:
# (priority, document type, transaction type used by the bank ledger).
FACT_CANDIDATES = (
    (3, "Purchase", "Expense"),
    (4, "Deposit", "Deposit"),
    (5, "SalesReceipt", "Sales Receipt"),
    (6, "JournalEntry", "Journal Entry"),
)
LINK_CANDIDATES = ((1, "Invoice"), (2, "Bill"))

# Bank-ledger transaction types folded together before matching.
CHEQUE_PAYMENT_TYPES = ("Bill Payment (Cheque)", "Bill Payment (Check)")
EXPENSE_TYPES = ("Cheque Expense", "Check")

BANK_COLUMNS = [
    "Corp", "TransactionDate", "TransactionType", "TransactionID_partial", "DocNumber", "Name",
    "Memo", "SplitAcc", "SplitAccID", "BankAccID", "BankAccNum", "BankAccName", "BankAmount",
    "Sign", "Currency",
]


def bank_accounts(entity_records: DataFrame) -> DataFrame:
    """Accounts of type Bank with their currency."""
    return (entity_records.where((F.col("entity") == "Account") & (F.col("AccountType") == "Bank"))
            .select(prefixed("Corp", "Id").alias("AccID"), F.col("CurrencyRef.value").alias("Currency")))


def txn_account_map(documents: DataFrame, entity_records: DataFrame) -> DataFrame:
    """One activity account per transaction id, by document-type priority.

    Candidates: invoice and bill payment links, then purchase, deposit, sales-receipt
    and journal lines (journal lines on bank accounts excluded).  The winner per id has
    the best priority, then the lowest line position, then the smaller account id.
    ``min_by`` aggregates partially before the shuffle, so a busy id costs one row per
    task.  Documents are read twice, once for their links and once for their lines.
    """
    links = entities.linked_txn(documents, entity_records, keep_position=True)
    link_priority = first_match([(F.col("entity") == e, F.lit(p)) for p, e in LINK_CANDIDATES], F.lit(None))
    linked = (links.where(F.col("entity").isin(*[e for _, e in LINK_CANDIDATES]))
              .select("TxnId", "TxnType", "AccID", link_priority.alias("priority"), "line_pos"))
    facts = entities.fact_lines(documents.where(F.col("entity").isin(*[e for _, e, _ in FACT_CANDIDATES])),
                                entity_records, keep_position=True)
    entity = F.col("TransactionType")
    banks = bank_accounts(entity_records).select("AccID", F.lit(True).alias("is_bank")).distinct()
    explained = (facts.join(banks, "AccID", "left")
                 .where((entity != "JournalEntry") | F.col("is_bank").isNull())
                 .select(F.col("TransactionID_partial").alias("TxnId"),
                         first_match([(entity == e, F.lit(t)) for _, e, t in FACT_CANDIDATES], None).alias("TxnType"), "AccID",
                         first_match([(entity == e, F.lit(p)) for p, e, _ in FACT_CANDIDATES], None).alias("priority"), "line_pos"))
    allc = linked.unionByName(explained)
    best = allc.groupBy("TxnId").agg(
        F.min_by(F.struct("TxnType", "AccID"), F.struct("priority", "line_pos", "AccID", "TxnType")).alias("w"))
    return best.select("TxnId", "w.TxnType", "w.AccID")


def bank_lookback_start(as_of: dt.date) -> dt.date:
    """First day of ``as_of``'s month one year earlier."""
    return dt.date(as_of.year - 1, as_of.month, 1)


def bank_activity(ledger: DataFrame, entity_records: DataFrame, as_of: dt.date) -> DataFrame:
    """General-ledger movements on bank accounts since the lookback start."""
    start = bank_lookback_start(as_of)
    gl = ledger.where((F.col("Report") == "GL") & (F.col("TransactionDate") >= F.lit(start)))
    joined = gl.join(bank_accounts(entity_records), "AccID", "inner")
    ttype = F.when(F.col("TransactionType").isin(*CHEQUE_PAYMENT_TYPES), F.lit("BillPaymentCheck")) \
        .otherwise(F.col("TransactionType"))
    return joined.select(
        "Corp", "TransactionDate", ttype.alias("TransactionType"), "TransactionID_partial", "DocNumber",
        "Name", "Memo", "SplitAcc", "SplitAccID",
        F.col("AccID").alias("BankAccID"), F.col("AccNum").alias("BankAccNum"),
        F.col("AccName").alias("BankAccName"), F.col("Amount").alias("BankAmount"),
        F.when(F.col("Amount") >= 0, "Positive").otherwise("Negative").alias("Sign"),
        "Currency")


def transfer_type(split_acc: str = "SplitAcc"):
    low = F.lower(F.col(split_acc))
    return (F.when(low.contains("visa"), "Visa Payment")
            .when(low.contains("due"), "Bank Transfer")
            .otherwise("Other Transfer"))


def bank_activity_match(activity: DataFrame, txn_map: DataFrame) -> DataFrame:
    """Each bank movement with the account that caused it.

    Transfers bypass the map: they are classified by their split account.  Other rows
    take the mapped account of their transaction id and type, NULL when unmatched.
    """
    folded = activity.withColumn(
        "TransactionType",
        F.when(F.col("TransactionType").isin(*EXPENSE_TYPES), F.lit("Expense")).otherwise(F.col("TransactionType")))
    is_transfer = F.col("TransactionType") == "Transfer"
    m = txn_map.select(F.col("TxnId"), F.col("TxnType"), F.col("AccID").alias("_mapped"))
    cond = ((folded.TransactionID_partial == m.TxnId) & (folded.TransactionType == m.TxnType)
            & (folded.TransactionType != "Transfer"))
    joined = folded.join(m, cond, "left")
    return joined.select(
        *BANK_COLUMNS,
        F.when(is_transfer, F.col("SplitAccID")).otherwise(F.col("_mapped")).alias("ActivityAccID"),
        F.when(is_transfer, transfer_type()).alias("TransferType"))


def unmatched_bank_report(matched: DataFrame) -> DataFrame:
    """Non-transfer bank movements that no activity account explains, by type."""
    return (matched.where((F.col("TransactionType") != "Transfer") & F.col("ActivityAccID").isNull())
            .groupBy("TransactionType").agg(F.count(F.lit(1)).alias("rows")))


def weekly_cash_flow(categorized: DataFrame) -> DataFrame:
    """Money into and out of each bank account per week, by category of what caused it.

    Movements that nothing explains form a group of their own.  Amounts stay in the bank
    account's currency; a missing amount counts as a movement of 0.
    """
    amount = F.coalesce("BankAmount", F.lit(0).cast(MONEY))
    none = F.lit(0).cast(MONEY)
    flow = categorized.groupBy("BankAccID", week_monday("TransactionDate").alias("Week"), "ProfitType", "Category").agg(
        F.max("Currency").alias("Currency"), F.sum(F.greatest(amount, none)).cast(MONEY).alias("Inflow"),
        F.sum(F.least(amount, none)).cast(MONEY).alias("Outflow"), F.sum(amount).cast(MONEY).alias("Net"),
        F.count(F.lit(1)).alias("Movements"))
    return flow.select("BankAccID", "Week", "ProfitType", "Category", "Currency", "Inflow", "Outflow", "Net", "Movements")
