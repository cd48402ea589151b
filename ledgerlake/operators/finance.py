"""Gold finance: classified P&L, gold accounts, monthly actuals and dashboard fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.classify import commodity, pillar, pillar_sql
from ledgerlake.functions.columns import (MONEY, RATE, fiscal_year, month_name, remap_sql, sql_map, sql_name,
                                          strip_blanks_sql)
from ledgerlake.sources.rules import Rules
from ledgerlake.operators.ledger import SIGN_FX_COLUMNS

# Profit types shown with costs positive (the second sign flip of the display amount).
DISPLAY_NEGATED_PROFIT_TYPES = (
    "Cost of Goods Sold", "Direct Operating Expenses", "Operating Overheads", "Other Expense",
)

GOLD_COLUMNS = SIGN_FX_COLUMNS + [
    "LocationRaw", "FiscalYear", "Month", "Pillar", "AmountDisplay", "record_type",
]

ALLOCATION_COLUMNS = GOLD_COLUMNS + ["classification_source", "split_perc"]

BUDGET_ACTUAL_COLUMNS = [
    "Location", "AccNum", "AccID", "FiscalYear", "Month", "DataType", "AmountCAD", "FXRate", "Pillar",
]

# Pillar dashboards fed by extracts; a row goes to each one named inside its pillar.
DASHBOARDS = ("Produce", "Grain", "Cattle", "Seed")


def strip_blanks(c: str) -> Column:
    """Trim leading and trailing white space of any kind (not only spaces)."""
    return F.expr(strip_blanks_sql(sql_name(c)))


def standard_location_sql(corp: str, location: str, rules: Rules) -> tuple[str, str]:
    """SQL text of ``(LocationRaw, Location)`` for a ledger location.

    ``LocationRaw`` is the corp's forced location if it has one, else the location.
    ``Location`` is that with NULL as ``Missing``, remapped once by the ledger location
    map, then trimmed.
    """
    forced = rules.mapping("forced_location")
    raw = sql_name(location)
    if forced:
        raw = f"coalesce(try_element_at({sql_map(forced)}, {sql_name(corp)}), {raw})"
    std = strip_blanks_sql(remap_sql(f"coalesce({raw}, 'Missing')", rules.mapping("location.ledger")))
    return raw, std


def location_pillars(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Distinct P&L ``(Corp, Location)`` pairs with the standardized location and pillar."""
    pairs = ledger.where(F.col("Report") == "PL").select("Corp", "Location").distinct()
    raw, std = standard_location_sql("Corp", "Location", rules)
    return pairs.select(
        "Corp", F.col("Location").alias("SourceLocation"), F.expr(raw).alias("LocationRaw"),
        F.expr(std).alias("Location"), F.expr(pillar_sql(std, rules)).alias("Pillar"))


def display_negated_accounts(accounts: DataFrame) -> DataFrame:
    return (accounts.where(F.col("ProfitType").isin(*DISPLAY_NEGATED_PROFIT_TYPES))
            .select("AccID", F.lit(True).alias("_flip")).distinct())


def gold_finance_ledger(converted: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Classified gold P&L from the sign-adjusted, converted ledger.

    Adds the fiscal calendar, standardized location and pillar, reroutes ``AccID``
    and derives ``AmountDisplay`` (costs shown positive), in one projection after a
    lookup of the accounts whose costs are shown positive.
    """
    raw, std = standard_location_sql("Corp", "Location", rules)
    rerouted = remap_sql(sql_name("AccID"), rules.mapping("accid_reroute"))
    pl = converted.where(F.col("Report") == "PL").select(
        *[c for c in converted.columns if c not in ("Location", "AccID")],
        F.expr(std).alias("Location"), F.expr(raw).alias("LocationRaw"), F.expr(rerouted).alias("AccID"))
    flipped = pl.join(display_negated_accounts(accounts), "AccID", "left")
    columns = {
        "FiscalYear": fiscal_year("TransactionDate"),
        "Month": month_name("TransactionDate"),
        "Pillar": F.expr(pillar_sql(sql_name("Location"), rules)),
        "AmountDisplay": F.when(F.col("_flip"), -F.col("AmountCAD")).otherwise(F.col("AmountCAD")).cast(MONEY),
        "record_type": F.lit("ORIGINAL"),
    }
    return flipped.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in GOLD_COLUMNS])


def gold_accounts(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Silver accounts plus ``Commodity`` from seed-corp membership and name keywords."""
    return accounts.withColumn("Commodity", commodity("AccName", rules, corp="Corp"))


def monthly_sum(gold: DataFrame, rules: Rules, first_fiscal_year: int = 2021) -> DataFrame:
    """Display amounts summed by location, account, fiscal year and month as actuals.

    Groups with a NULL key are left out.  Partial aggregation runs before the shuffle,
    so a location holding a large share of rows costs no more than its group count.
    """
    keys = ["Location", "AccNum", "FiscalYear", "Month", "AccID"]
    keep = F.col("FiscalYear") >= first_fiscal_year
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    filtered = gold.where(keep)
    summed = filtered.groupBy(*keys).agg(F.sum("AmountDisplay").cast(MONEY).alias("AmountCAD"))
    return summed.select(
        "Location", "AccNum", "AccID", "FiscalYear", "Month",
        F.lit("Actual").alias("DataType"), "AmountCAD",
        F.lit(None).cast(RATE).alias("FXRate"),
        pillar("Location", rules).alias("Pillar"))


def dashboard_extracts(gold: DataFrame, dashboards: tuple[str, ...] = DASHBOARDS) -> DataFrame:
    """One row per gold row and dashboard whose name occurs in the row's pillar."""
    names = F.array(*[F.lit(d) for d in dashboards])
    matched = F.filter(names, lambda d: F.coalesce(F.col("Pillar").contains(d), F.lit(False)))
    return (gold.select(F.explode(matched).alias("dashboard"), *gold.columns))
