"""Finance's override rules: ordered corrections of location, pillar, corp and category.

A rule names the job it belongs to, when it holds (corp, first fiscal year, a match on the
location or name, an exception) and what it sets.  Rules are edited by people and few, so
they become ``CASE`` expressions inside the job's own projection: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import sql_literal, sql_name, strip_blanks_sql
from ledgerlake.operators.labour import apply_in_order, roll_up_region
from ledgerlake.sources.rules import OverrideRule, Rules

#: Pillar of every payroll row at the regional ranch location.
REGIONAL_PILLAR = "Cattle-CowCalf"


def matches_sql(rule: OverrideRule, text: str) -> str:
    """SQL test of column ``text`` against the rule's pattern; ``contains`` ignores case."""
    column, pattern = sql_name(text), sql_literal(rule.pattern)
    return {"any": "true",
            "exact": f"{column} = {pattern}",
            "contains": f"contains(lower({column}), lower({pattern}))"}.get(rule.match, "false")


def holds_sql(rule: OverrideRule, text: str, corp: str | None = None, year: str | None = None) -> str:
    """SQL test of a whole rule; its corp and first year count where a column is given for them."""
    tests = [matches_sql(rule, text)]
    if corp and rule.corp is not None:
        tests.append(f"{sql_name(corp)} = {sql_literal(rule.corp)}")
    if year and rule.from_year is not None:
        tests.append(f"{sql_name(year)} >= {rule.from_year}")
    if rule.unless is not None:
        tests.append(f"NOT ({sql_name(text)} <=> {sql_literal(rule.unless)})")
    return " AND ".join(tests)


def _settings(rule: OverrideRule, **columns: str | None) -> dict[str, str]:
    return {name: sql_literal(value) for name, value in columns.items() if value is not None}


def override_ledger(gold: DataFrame, overrides: list[OverrideRule]) -> DataFrame:
    """P&L rows with location, pillar and corp corrected; each rule sees what earlier ones left."""
    steps = [(holds_sql(r, "Location", "Corp", "FiscalYear"),
              _settings(r, Location=r.location, Pillar=r.pillar, Corp=r.to_corp)) for r in overrides]
    return apply_in_order(gold, steps).select(*gold.columns)


def roll_up_payroll(payroll: DataFrame, overrides: list[OverrideRule], rules: Rules) -> DataFrame:
    """Payroll rows with listed sites folded together, then member ranches into their region."""
    steps = [(holds_sql(r, "Location"), _settings(r, Location=r.location, Pillar=r.pillar)) for r in overrides]
    folded = apply_in_order(payroll, steps).withColumn("Location", roll_up_region("Location", rules))
    at_region = F.col("Location") == F.lit(rules.regional_location)
    return folded.withColumn("Pillar", F.when(at_region, REGIONAL_PILLAR).otherwise(F.col("Pillar"))).select(*payroll.columns)


def group_locations(groups: DataFrame, overrides: list[OverrideRule], rules: Rules) -> DataFrame:
    """Ledger location of each time-tracking group: the last rule that holds for its name wins.

    ``LocationDetail`` is the rule's location, ``Location`` the same with member ranches
    folded into their region; both are NULL if no rule holds.
    """
    named = groups.select("corp", "corp_short", F.col("ref_id").alias("group_id"),
                          F.expr(strip_blanks_sql("name")).alias("group_name"))
    last_first = sorted((r for r in overrides if r.location is not None), key=lambda r: r.rule_no, reverse=True)
    listed = ", ".join(f"struct({', '.join(map(sql_literal, (r.corp, r.match, r.pattern, r.location)))})" for r in last_first)
    # One list of rules, so that the name is worked out once and not again for each rule.
    found = F.expr(f"""get(filter(CAST(array({listed}) AS array<struct<corp:string,match:string,pattern:string,location:string>>),
        r -> (r.corp IS NULL OR r.corp = corp_short)
             AND (r.match = 'any' OR (r.match = 'exact' AND group_name = r.pattern)
                  OR (r.match = 'contains' AND contains(lower(group_name), lower(r.pattern))))), 0).location""")
    return (named.withColumn("LocationDetail", found)
            .withColumn("Location", roll_up_region("LocationDetail", rules)))


def unmapped_groups(located: DataFrame, users: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Groups without a location, with their users and the hours these users worked."""
    worked = timesheets.groupBy("user_id").agg(F.sum("duration").alias("hours"))
    of_group = (users.select("user_id", "group_id").join(worked, "user_id", "left")
                .groupBy("group_id").agg(F.count(F.lit(1)).alias("users"), F.sum("hours").alias("hours")))
    return (located.where(F.col("Location").isNull()).join(of_group, "group_id", "left")
            .select("corp", "group_id", "group_name", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                    F.coalesce("hours", F.lit(0.0)).alias("hours")))


def categorize_bank_activity(matched: DataFrame, accounts: DataFrame, overrides: list[OverrideRule]) -> DataFrame:
    """Bank movements with name, category and profit type of the account that caused them.

    Listed accounts, bank transfers and sales tax payments then take finance's own values.
    Movements without such an account stay, with NULLs.
    """
    names = accounts.select(F.col("AccID").alias("ActivityAccID"), F.col("AccNum").alias("ActivityAccNum"),
                            F.col("AccName").alias("ActivityAccName"), "ProfitType", "Category",
                            F.col("CurrencyID").alias("ActivityCurrency"))
    last = {r.pattern: r for r in sorted(overrides, key=lambda r: r.rule_no)}
    listed = [(f"ActivityAccID = {sql_literal(account)}", _settings(r, ProfitType=r.profit_type, Category=r.category))
              for account, r in last.items()]
    manual = {"ActivityAccNum": "'Manual Adjustment'", "ActivityAccName": "'Manual Adjustment'"}
    sales_tax = "TransactionType = 'Sales Tax Payment'"
    fixed = [
        ("TransferType = 'Bank Transfer'", {"Category": "'Bank Transfer'"}),
        (sales_tax, manual),
        (f"{sales_tax} AND Sign = 'Positive'",
         {"ProfitType": "'Other Operating Revenue'", "Category": "'Miscellaneous income'"}),
        (f"{sales_tax} AND Sign = 'Negative'",
         {"ProfitType": "'Operating Overheads'", "Category": "'Office and miscellaneous'"}),
    ]
    return apply_in_order(matched.join(names, "ActivityAccID", "left"), listed + fixed).select(
        *matched.columns, "ActivityAccNum", "ActivityAccName", "ProfitType", "Category", "ActivityCurrency")


def uncovered_locations(gold: DataFrame) -> DataFrame:
    """Ledger locations that no pillar rule covers, with their rows and latest date."""
    return (gold.where(F.col("Pillar").isin("Unclassified", "Missing"))
            .groupBy("Corp", F.coalesce("Location", F.lit("Missing")).alias("Location"), "Pillar")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("TransactionDate").alias("last_date")))


def labour_cost_per_hour(payroll: DataFrame, hours: DataFrame) -> DataFrame:
    """Payroll cost, worked hours and their quotient per location and pay period."""
    keys = ["Location", "PPName"]
    cost = payroll.dropna(subset=keys).groupBy(*keys).agg(F.sum("AmountDisplay").cast("decimal(19,4)").alias("PayrollCost"))
    worked = hours.dropna(subset=keys).groupBy(*keys).agg(F.sum("duration").alias("Hours"))
    return cost.join(worked, keys, "full").select(
        *keys, "PayrollCost", "Hours", F.try_divide(F.col("PayrollCost").cast("double"), "Hours").alias("CostPerHour"))
