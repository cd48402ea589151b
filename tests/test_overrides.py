"""Override rules, delivery loads and the daily rate history on hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import deliveries, fx, overrides
from ledgerlake.plans import banking, finance, labour
from ledgerlake.sources.rules import OverrideRule, Rules

REGION = Rules({"regional_ranches": [("Region", "Ranch A"), ("Region", "Ranch B")], "stored_rate": [("", "1.365")]})


def test_ledger_rules_see_what_earlier_ones_left(spark):
    rows = spark.createDataFrame(
        [("TL", "Start", "Grain", 2024), ("TL", "Start", "Grain", 2020), ("BH", "Start", "Grain", 2024), ("TL", "Keep it", "Grain", 2024)],
        "Corp string, Location string, Pillar string, FiscalYear int")
    rules = [OverrideRule(1, corp="TL", from_year=2024, pattern="Start", location="A", pillar="Produce"),
             OverrideRule(2, pattern="A", to_corp="X"),
             OverrideRule(3, match="contains", pattern="KEEP", unless="Keep it", location="Gone")]
    assert [tuple(r) for r in overrides.override_ledger(rows, rules).collect()] == [
        ("X", "A", "Produce", 2024), ("TL", "Start", "Grain", 2020), ("BH", "Start", "Grain", 2024), ("TL", "Keep it", "Grain", 2024)]


def test_payroll_sites_fold_into_the_region_last(spark):
    rows = spark.createDataFrame([("Shop", "Grain"), ("Ranch B", "Grain"), (None, "Missing")], "Location string, Pillar string")
    rules = [OverrideRule(1, pattern="Shop", location="Ranch A")]
    got = overrides.roll_up_payroll(rows, rules, REGION).collect()
    assert [tuple(r) for r in got] == [("Region", "Cattle-CowCalf"), ("Region", "Cattle-CowCalf"), (None, "Missing")]


def test_last_rule_locates_a_group_by_its_own_name(spark):
    groups = spark.createDataFrame(
        [("c", "TL", "1", " North Yard "), ("c", "TL", "2", None), ("c", "BH", "3", "north yard"), ("c", "BH", "4", "x")],
        "corp string, corp_short string, ref_id string, name string")
    rules = [OverrideRule(1, match="contains", pattern="NORTH", location="Ranch A"),
             OverrideRule(2, pattern="North Yard", location="Yard"), OverrideRule(3, pattern="North Yard"),
             OverrideRule(0, corp="TL", match="any", pattern="*", location="Else")]
    got = {r.group_id: (r.LocationDetail, r.Location) for r in overrides.group_locations(groups, rules, REGION).collect()}
    assert got == {"1": ("Yard", "Yard"), "2": ("Else", "Else"), "3": ("Ranch A", "Region"), "4": (None, None)}


def test_bank_categories_by_account_transfer_and_sales_tax(spark):
    moves = spark.createDataFrame(
        [("a1", "Expense", None, "Negative"), ("a2", "Transfer", "Bank Transfer", "Positive"),
         (None, "Sales Tax Payment", None, "Negative"), (None, "Expense", None, "Positive")],
        "ActivityAccID string, TransactionType string, TransferType string, Sign string")
    accounts = spark.createDataFrame(
        [("a1", "n1", "Fuel", "Cost", "Inputs", "CAD"), ("a2", "n2", "Due", "Cost", "Inputs", "CAD")],
        "AccID string, AccNum string, AccName string, ProfitType string, Category string, CurrencyID string")
    rules = [OverrideRule(1, pattern="a1", profit_type="Old", category="Old"), OverrideRule(2, pattern="a1", profit_type="Asset")]
    got = overrides.categorize_bank_activity(moves, accounts, rules).collect()
    assert {(r.ActivityAccID, r.TransactionType): (r.ActivityAccName, r.ProfitType, r.Category) for r in got} == {
        ("a1", "Expense"): ("Fuel", "Asset", "Inputs"), ("a2", "Transfer"): ("Due", "Cost", "Bank Transfer"),
        (None, "Sales Tax Payment"): ("Manual Adjustment", "Operating Overheads", "Office and miscellaneous"),
        (None, "Expense"): (None, None, None)}


def test_delivery_loads_keep_rows_with_unreadable_values(spark):
    rows = [(1, "M", "10/05/2025 02:35 PM", " 40", "2025", " Farm ", "", "77.5 "), (2, "M", "1/2/2024 12:05 am", "4.5", "x", None, " ", "1,5"),
            (3, "M", "13/45/2024 01:00 PM", None, "", "a", "b", "12d")]
    exports = spark.createDataFrame(rows, "load_no long, location string, date string, harvest_profit_id string, "
                                          "crop_year string, entity_share string, crop string, lbs string")
    assert [tuple(r)[2:] for r in deliveries.delivery_loads(exports).collect()] == [
        (dt.datetime(2025, 10, 5, 14, 35), 40, 2025, "Farm ", None, 77.5),
        (dt.datetime(2024, 1, 2, 0, 5), None, None, None, None, None), (None, None, None, "a", "b", None)]


def test_rate_history_fills_days_and_skips_bad_candidates(spark):
    rows = [(1, "b", 2, "USDCAD", "2024-01-02 10:00:00", 1.3), (2, "a", 1, "USDCAD", "2024-01-01 10:00:00", 9.0),
            (3, "a", 1, "USDCAD", "2024-01-04 10:00:00", 1.4), (4, "a", 1, "USDCAD", "2024-01-05 09:00:00", 0.1),
            (5, "b", 2, "USDCAD", "2024-01-05 09:00:00", float("nan")), (6, "a", 1, "EURCAD", "2024-02-05 09:00:00", 1.5)]
    quotes = spark.createDataFrame(rows, "quote_id long, provider string, priority int, pair string, observed_at string, rate double")
    got = fx.fx_rate_history(quotes.withColumn("observed_at", quotes.observed_at.cast("timestamp")), REGION).orderBy("day").collect()
    assert [(r.day.day, r.rate, r.provider) for r in got] == [
        (1, Decimal("1.365000"), "stored"), (2, Decimal("1.300000"), "b"), (3, Decimal("1.300000"), "b"),
        (4, Decimal("1.400000"), "a"), (5, Decimal("1.400000"), "a")]


def test_overridden_tables_keep_rows_and_amounts(spark, sf_small):
    def total(df):
        return df.selectExpr("count(*)", "sum(AmountDisplay)").first()

    payroll = labour.payroll_location_rollup(spark, sf_small)
    assert total(payroll) == total(labour.pay_period_assign(spark, sf_small))
    assert total(finance.ledger_record_overrides(spark, sf_small)) == total(finance.gold_finance_ledger(spark, sf_small))
    assert banking.bank_category_overrides(spark, sf_small).count() == banking.bank_activity_match(spark, sf_small).count()
    cost = labour.labour_cost_per_hour(spark, sf_small).selectExpr("sum(PayrollCost)").first()[0]
    assert cost == payroll.where("Location IS NOT NULL AND PPName IS NOT NULL").selectExpr("sum(AmountDisplay)").first()[0]
    located = finance.uncovered_ledger_locations(spark, sf_small)
    assert located.count() == located.select("Corp", "Location").distinct().count() > 0
