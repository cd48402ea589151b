"""Silver dimensions and line-grain facts from landed accounting records.

Accounting ids are unique only within a corp, so every id is prefixed with the corp
code.  Dimensions are small and fixed in size; facts grow with the data and are
exploded to line grain in a single narrow projection, with dimension lookups left to
Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.columns import MONEY, null_if_text_none, prefixed, utc_instant

SALES_ENTITIES = ("Invoice", "SalesReceipt")
LINKED_ENTITIES = ("Invoice", "SalesReceipt", "Bill")
SKIPPED_LINE_TYPES = ("SubTotalLineDetail", "DescriptionOnly")
ENTITY_ROLES = ("Vendor", "Customer", "Employee")


def flatten_structs(df: DataFrame, columns: list[str], sep: str = "_") -> list[Column]:
    """``Parent_child`` columns for every field of the named struct columns.

    The projection is generated from the schema, so a NULL struct gives NULL fields
    and arrays stay as they are.
    """
    out: list[Column] = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, StructType):
            out.extend(F.col(f"{name}.{f.name}").alias(f"{name}{sep}{f.name}") for f in dtype.fields)
        else:
            out.append(F.col(name))
    return out


def _records(entity_records: DataFrame, *entities: str) -> DataFrame:
    return entity_records.where(F.col("entity").isin(*entities))


def _ref(ref_col: str) -> Column:
    return prefixed("Corp", F.col(f"{ref_col}.value"))


def silver_accounts(entity_records: DataFrame, classification: DataFrame) -> DataFrame:
    """Account dimension: prefixed ids and numbers, chart classification by number."""
    acct_num = null_if_text_none("AcctNum")
    accounts = _records(entity_records, "Account").select(
        prefixed("Corp", "Id").alias("AccID"),
        prefixed("Corp", acct_num).alias("AccNum"),
        F.col("Name").alias("AccName"),
        "AccountType", "Active",
        F.col("CurrencyRef.value").alias("CurrencyID"),
        "Corp",
        F.concat(acct_num, F.lit(" "), F.col("Name")).alias("DisplayName"),
        utc_instant("MetaData.CreateTime").alias("CreatedAt"),
        utc_instant("MetaData.LastUpdatedTime").alias("UpdatedAt"),
    )
    cls = classification.select("AccNum", "AccountingType", "ProfitType", "Category", "Subcategory")
    return accounts.join(cls, "AccNum", "left").select(
        "AccID", "AccNum", "AccName", "AccountType", "Active", "CurrencyID", "Corp",
        "AccountingType", "ProfitType", "Category", "Subcategory", "DisplayName",
        "CreatedAt", "UpdatedAt")


def silver_items(entity_records: DataFrame) -> DataFrame:
    return _records(entity_records, "Item").select(
        prefixed("Corp", "Id").alias("ItemID"),
        "Name", "Description", "FullyQualifiedName", "Type", "Active", "Taxable", "SubItem",
        "Level",
        _ref("IncomeAccountRef").alias("IncomeAccountID"),
        _ref("ExpenseAccountRef").alias("ExpenseAccountID"),
        _ref("ParentRef").alias("ParentID"),
        "Corp",
        utc_instant("MetaData.CreateTime").alias("CreatedAt"),
        utc_instant("MetaData.LastUpdatedTime").alias("UpdatedAt"),
    )


def silver_customers(entity_records: DataFrame) -> DataFrame:
    df = _records(entity_records, "Customer")
    return df.select(
        prefixed("Corp", "Id").alias("CustomerID"),
        F.col("FullyQualifiedName").alias("Name"),
        "Active", "Balance",
        F.col("CurrencyRef.value").alias("CurrencyID"),
        _ref("SalesTermRef").alias("TermID"),
        *flatten_structs(df, ["BillAddr", "PrimaryEmailAddr", "PrimaryPhone", "Mobile"]),
        "Corp",
    )


def silver_vendors(entity_records: DataFrame) -> DataFrame:
    df = _records(entity_records, "Vendor")
    return df.select(
        prefixed("Corp", "Id").alias("VendorID"),
        "DisplayName", "Active", "Vendor1099", "Balance",
        F.col("CurrencyRef.value").alias("CurrencyID"),
        *flatten_structs(df, ["BillAddr", "PrimaryEmailAddr", "PrimaryPhone"]),
        "Corp",
    )


def silver_classes_farms(entity_records: DataFrame) -> DataFrame:
    """Class and farm (department) dimensions, tagged by ``kind``."""
    is_class = F.col("entity") == "Class"
    return _records(entity_records, "Class", "Department").select(
        F.when(is_class, "Class").otherwise("Farm").alias("kind"),
        prefixed("Corp", "Id").alias("ID"),
        "Name", "FullyQualifiedName", "Active",
        F.when(is_class, F.col("SubClass")).otherwise(F.col("SubDepartment")).alias("IsSub"),
        _ref("ParentRef").alias("ParentID"),
        "Corp",
    )


def silver_terms(entity_records: DataFrame) -> DataFrame:
    return _records(entity_records, "Term").select(
        prefixed("Corp", "Id").alias("TermID"), "Name", "DueDays", "Active", "Corp")


def item_accounts(entity_records: DataFrame) -> DataFrame:
    """``ItemID -> (IncomeAccountID, ExpenseAccountID)`` for line account resolution."""
    return silver_items(entity_records).select("ItemID", "IncomeAccountID", "ExpenseAccountID")


def document_lines(documents: DataFrame, entities: tuple[str, ...] | None = None) -> DataFrame:
    """One row per kept document line, header fields repeated, with ``line_pos``.

    A line is kept when it has an ``Id`` and is not a subtotal or description-only line;
    a line without ``DetailType`` is kept.  ``line_pos`` is the line's position in its
    document, which later decides ties in document order.
    """
    docs = documents if entities is None else documents.where(F.col("entity").isin(*entities))
    ln = F.col("ln")
    keep = ln["Id"].isNotNull() & (ln["DetailType"].isNull() | ~ln["DetailType"].isin(*SKIPPED_LINE_TYPES))
    return docs.select("*", F.posexplode("Line").alias("line_pos", "ln")).where(keep)


def resolve_line_accounts(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Attach ``AccID`` to exploded lines.

    Sales lines take the item's income account; item-based bill lines take the item's
    expense account, even when it is NULL; every other line keeps its own account.
    """
    ln = F.col("ln")
    item_ref = F.coalesce(ln["SalesItemLineDetail"]["ItemRef"]["value"],
                          ln["ItemBasedExpenseLineDetail"]["ItemRef"]["value"])
    own_acc = F.coalesce(ln["AccountBasedExpenseLineDetail"]["AccountRef"]["value"],
                         ln["JournalEntryLineDetail"]["AccountRef"]["value"],
                         ln["DepositLineDetail"]["AccountRef"]["value"])
    with_item = lines.withColumn("ItemID", prefixed("Corp", item_ref)).join(items, "ItemID", "left")
    entity = F.col("entity")
    item_based_bill = (entity == "Bill") & ln["ItemBasedExpenseLineDetail"]["ItemRef"]["value"].isNotNull()
    return with_item.withColumn(
        "AccID",
        F.when(entity.isin(*SALES_ENTITIES), F.col("IncomeAccountID"))
         .when(item_based_bill, F.col("ExpenseAccountID"))
         .otherwise(prefixed("Corp", own_acc)))


def _entity_ref() -> tuple[Column, Column]:
    ln = F.col("ln")
    entity = F.col("entity")
    etype = (F.when(entity == "Purchase", F.col("EntityRef.type"))
             .when(entity == "JournalEntry", ln["JournalEntryLineDetail"]["Entity"]["Type"])
             .when(entity == "Deposit", ln["DepositLineDetail"]["Entity"]["type"]))
    eid = (F.when(entity == "Purchase", F.col("EntityRef.value"))
           .when(entity == "JournalEntry", ln["JournalEntryLineDetail"]["Entity"]["EntityRef"]["value"])
           .when(entity == "Deposit", ln["DepositLineDetail"]["Entity"]["value"]))
    return etype, eid


FACT_COLUMNS = [
    "TransactionID", "TransactionID_partial", "TransactionType", "Corp", "TxnDate", "DocNumber",
    "LineId", "DetailType", "Amount", "ItemID", "AccID", "BankAccID", "VendorID", "CustomerID",
    "EmployeeID", "PostingType",
]


def fact_lines(documents: DataFrame, entity_records: DataFrame,
               keep_position: bool = False) -> DataFrame:
    """Conformed line-grain facts of all document types.

    Identical repeated documents count once (identical line rows collapse).  With
    ``keep_position`` the line's position in its document is kept as ``line_pos``.
    """
    lines = resolve_line_accounts(document_lines(documents), item_accounts(entity_records))
    ln = F.col("ln")
    etype, eid = _entity_ref()
    entity = F.col("entity")
    doc_number = null_if_text_none("DocNumber")
    bank = (F.when(entity == "Purchase", F.col("AccountRef.value"))
            .when(entity == "Deposit", F.col("DepositToAccountRef.value")))
    partial = prefixed("Corp", "Id")
    roles = [F.when(F.lower(etype) == role.lower(), prefixed("Corp", eid)).alias(f"{role}ID")
             for role in ENTITY_ROLES]
    cols = [
        F.concat_ws("-", F.substring(entity, 1, 1), partial, ln["Id"]).alias("TransactionID"),
        partial.alias("TransactionID_partial"),
        entity.alias("TransactionType"),
        "Corp", "TxnDate",
        F.concat(F.col("Corp"), F.lit("-"), doc_number).alias("DocNumber"),
        ln["Id"].alias("LineId"),
        ln["DetailType"].alias("DetailType"),
        ln["Amount"].cast(MONEY).alias("Amount"),
        "ItemID", "AccID",
        prefixed("Corp", bank).alias("BankAccID"),
        *roles,
        ln["JournalEntryLineDetail"]["PostingType"].alias("PostingType"),
    ]
    if keep_position:
        cols.append("line_pos")
    return lines.select(*cols).distinct()


def linked_txn(documents: DataFrame, entity_records: DataFrame,
               keep_position: bool = False) -> DataFrame:
    """Invoice, sales receipt and bill lines bridged to the transactions they link to."""
    lines = resolve_line_accounts(document_lines(documents, LINKED_ENTITIES),
                                  item_accounts(entity_records))
    links = (lines.select("*", F.explode("LinkedTxn").alias("link"))
             .where(F.col("link.TxnId").isNotNull()))
    cols = [
        prefixed("Corp", "link.TxnId").alias("TxnId"),
        F.col("link.TxnType").alias("TxnType"),
        prefixed("Corp", "Id").alias("TransactionID"),
        "AccID", "Corp",
    ]
    if keep_position:
        cols += ["entity", "line_pos"]
    return links.select(*cols).distinct()
