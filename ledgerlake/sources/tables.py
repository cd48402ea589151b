"""Typed readers for the landed and stored tables.

Every source has a declared schema; nothing is inferred at read time.  Parquet
tables are read through the declared schema too, so a changed upstream type fails
loudly instead of drifting, and only the declared columns are scanned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REF = "struct<value:string>"

LINE = (
    "array<struct<Id:string,LineNum:int,DetailType:string,Description:string,Amount:double,"
    f"SalesItemLineDetail:struct<ItemRef:{REF},ClassRef:{REF},UnitPrice:double,Qty:double>,"
    f"AccountBasedExpenseLineDetail:struct<AccountRef:{REF},ClassRef:{REF},CustomerRef:{REF}>,"
    f"ItemBasedExpenseLineDetail:struct<ItemRef:{REF},UnitPrice:double,Qty:double>,"
    f"JournalEntryLineDetail:struct<PostingType:string,AccountRef:{REF},DepartmentRef:{REF},"
    f"ClassRef:{REF},Entity:struct<Type:string,EntityRef:{REF}>>,"
    f"DepositLineDetail:struct<AccountRef:{REF},PaymentMethodRef:{REF},"
    "Entity:struct<value:string,type:string>>>>"
)

META = "struct<CreateTime:string,LastUpdatedTime:string>"

LEDGER_COLUMNS = [
    "Corp", "Report", "TransactionDate", "TransactionType", "DocNumber", "IsAdjust", "Name",
    "Location", "Class", "Memo", "SplitAcc", "Amount", "Balance", "TransactionID_partial",
    "NameID", "SplitAccID", "ClassID", "FarmID", "AccID", "AccNum", "AccName",
]

SCHEMAS: dict[str, str] = {
    "ledger_detail": (
        "Corp string, Report string, TransactionDate date, TransactionType string, "
        "DocNumber string, IsAdjust string, Name string, Location string, Class string, "
        "Memo string, SplitAcc string, Amount decimal(19,4), Balance decimal(19,4), "
        "TransactionID_partial string, NameID string, SplitAccID string, ClassID string, "
        "FarmID string, AccID string, AccNum string, AccName string"
    ),
    "report_slices": (
        "slice_id bigint, Corp string, report string, slice_start date, slice_end date, "
        "fetched_at timestamp, body string"
    ),
    "txn_documents": (
        f"Corp string, entity string, Id string, DocNumber string, TxnDate date, MetaData {META}, "
        f"CurrencyRef {REF}, CustomerRef {REF}, VendorRef {REF}, DepartmentRef {REF}, "
        f"ClassRef {REF}, APAccountRef {REF}, AccountRef {REF}, DepositToAccountRef {REF}, "
        f"SalesTermRef {REF}, EntityRef struct<value:string,type:string>, CustomerMemo {REF}, "
        "PaymentType string, Credit boolean, Adjustment boolean, TotalAmt decimal(19,4), "
        "Balance decimal(19,4), DueDate date, PrivateNote string, "
        f"LinkedTxn array<struct<TxnId:string,TxnType:string>>, Line {LINE}"
    ),
    "entity_records": (
        "Corp string, entity string, Id string, AcctNum string, Name string, "
        "FullyQualifiedName string, Classification string, AccountType string, "
        "AccountSubType string, SubAccount boolean, Active boolean, "
        f"CurrencyRef {REF}, ParentRef {REF}, Description string, Type string, "
        "Taxable boolean, SubItem boolean, Level int, "
        f"IncomeAccountRef {REF}, ExpenseAccountRef {REF}, SubClass boolean, "
        f"SubDepartment boolean, Balance decimal(19,4), SalesTermRef {REF}, "
        "BillAddr struct<Id:string,Line1:string,City:string,CountrySubDivisionCode:string,"
        "PostalCode:string>, PrimaryEmailAddr struct<Address:string>, "
        "PrimaryPhone struct<FreeFormNumber:string>, Mobile struct<FreeFormNumber:string>, "
        f"DisplayName string, Vendor1099 boolean, DueDays int, MetaData {META}"
    ),
    "account_outline": "row_no bigint, child string, parent string",
    "timesheet_rows": (
        "id bigint, user_id bigint, jobcode_id bigint, created_by_user_id bigint, "
        "state string, start string, `end` string, duration bigint, date string, tz string, "
        "type string, on_the_clock boolean, notes string, last_modified string, "
        "organisation string, page int, fetched_at timestamp"
    ),
    "time_refs": (
        "id bigint, kind string, organisation string, name string, first_name string, "
        "last_name string, username string, employee_number string, group_id bigint, "
        "active boolean, manager_ids array<string>, type string, created string, "
        "last_modified string"
    ),
    "pay_calendar": "PP int, START date, `END` date, Cycle int, FiscalYear int",
    "budget_wide": (
        "source_file string, Pillar string, Currency string, Location string, "
        "Category string, Account string, November decimal(19,4), December decimal(19,4), "
        "January decimal(19,4), February decimal(19,4), March decimal(19,4), "
        "April decimal(19,4), May decimal(19,4), June decimal(19,4), July decimal(19,4), "
        "August decimal(19,4), September decimal(19,4), October decimal(19,4)"
    ),
    "fx_quotes": (
        "quote_id bigint, provider string, priority int, pair string, "
        "observed_at timestamp, rate double"
    ),
    "override_rules": (
        "rule_no bigint, job string, corp string, from_year int, match string, pattern string, "
        "unless string, location string, pillar string, to_corp string, profit_type string, category string"
    ),
    "delivery_loads": (
        "load_no bigint, location string, date string, harvest_profit_id string, crop_year string, "
        "entity_share string, crop string, lbs string"
    ),
    "rule_contracts": "contract string, section string, name string, value string, ord int",
}

# Budget month columns in fiscal order (November opens the fiscal year).
BUDGET_MONTHS = [
    "November", "December", "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema.

    ``site_inputs`` carries one column per month and grows a column every month, so it
    is the one table read with the columns it has.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def columns_of(table: str) -> list[str]:
    """Names of the columns that ``table`` is declared with."""
    return StructType.fromDDL(SCHEMAS[table]).names


def or_empty(spark: SparkSession, schema: str, read: Callable[[], DataFrame]) -> DataFrame:
    """What ``read`` gives, or no rows if nothing has landed under its path yet."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landed_json(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Landed accounting files as ``table`` holds them: ``txn_documents`` or ``entity_records``.

    A file is a JSON array of records.  The files sit in ``<path>/Corp=<code>/entity=<name>/``
    folders, which give ``Corp`` and ``entity``, so a corp's files can be pruned by filter.
    Missing and empty files contribute no rows.
    """
    schema = SCHEMAS[table]
    rows = or_empty(spark, schema, lambda: spark.read.schema(schema).option("multiLine", True).json(path))
    return rows.select(*columns_of(table))


def read_documents_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed accounting documents of all types."""
    return read_landed_json(spark, path, "txn_documents")
