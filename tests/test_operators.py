"""Hand-computed cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import fiscal_year, local_wall_clock, month_name, utc_instant
from ledgerlake.operators import (allocation, banking, entities, fx, hierarchy, labour, ledger,
                                  summary)
from ledgerlake.sources.rules import rules_from_rows

D = dt.date

# Made-up rules for the tests: two corps (one US), one mixed site, two class labels.
RULE_ROWS = [
    ("country", "C1", "CA", 1), ("country", "U1", "US", 2),
    ("stored_rate", "USDCAD", "1.365000", 3), ("stored_rate_time", "USDCAD", "2026-12-01T00:00:00Z", 4),
    ("pillar_locations", "Grain", "north field", 5), ("pillar_locations", "Cattle-Feedlot", "ridge", 6),
    ("mixed_sites", "Ridge", "Ridge", 7),
    ("class_labels", "feedlot", "(HD)", 8), ("class_labels", "cow/calf", "(CC)", 9),
    ("default_offset_days", "*", "5", 10), ("earliest_shifted_date", "*", "2021-12-20", 11),
    ("regional_ranches", "West", "Ranch A", 12), ("regional_ranches", "West", "Ranch B", 13),
    ("commodities", "Grain", "wheat", 14),
]
RULES = rules_from_rows(RULE_ROWS)


def test_fiscal_calendar(spark):
    df = spark.createDataFrame([(D(2025, 10, 31),), (D(2025, 11, 1),), (None,)], "d date")
    got = df.select(fiscal_year("d").alias("fy"), month_name("d").alias("m")).collect()
    assert [(r.fy, r.m) for r in got] == [(2025, "October"), (2026, "November"), (None, None)]


def test_instants_and_wall_clock(spark):
    df = spark.createDataFrame([("2025-03-01T18:30:00-08:00",), ("",)], "t string")
    got = df.select(F.to_date(utc_instant("t")).alias("d"), local_wall_clock("t").alias("w")).collect()
    assert got[0].d == D(2025, 3, 2)
    assert got[0].w == dt.datetime(2025, 3, 1, 18, 30)
    assert got[1].w is None


def _ledger_row(**kw):
    base = dict(Corp="U1", Report="PL", TransactionDate=D(2025, 5, 1), TransactionType="Bill", DocNumber=None,
                IsAdjust=None, Name=None, Location="Ridge", Class=None, Memo=None, SplitAcc="x",
                Amount=Decimal("100"), Balance=Decimal("0"), TransactionID_partial="U11", NameID=None,
                SplitAccID="U19", ClassID=None, FarmID=None, AccID="U15", AccNum="U1500000", AccName="Feed")
    base.update(kw)
    return base


LEDGER_SCHEMA = (
    "Corp string, Report string, TransactionDate date, TransactionType string, DocNumber string, "
    "IsAdjust string, Name string, Location string, Class string, Memo string, SplitAcc string, "
    "Amount decimal(19,4), Balance decimal(19,4), TransactionID_partial string, NameID string, "
    "SplitAccID string, ClassID string, FarmID string, AccID string, AccNum string, AccName string")

ENTITY_SCHEMA = "Corp string, entity string, Id string, AccountType string, CurrencyRef struct<value:string>"


def test_sign_and_fx(spark):
    rows = [_ledger_row(), _ledger_row(Corp="C1", AccID="C15", Amount=None), _ledger_row(AccID="U199")]
    cols = LEDGER_SCHEMA.split(", ")
    led = spark.createDataFrame([tuple(r[c.split()[0]] for c in cols) for r in rows], LEDGER_SCHEMA)
    er = spark.createDataFrame([("U1", "Account", "5", "Expense", ("CAD",)),
                                ("C1", "Account", "5", "Expense", ("CAD",))], ENTITY_SCHEMA)
    out = ledger.ledger_sign_fx(led, er, RULES).orderBy("Corp", "AccID").collect()
    c1, u1, u1_unknown = out
    assert c1.AmountAdj == Decimal("0.0000") and c1.AmountCAD == Decimal("0.0000") and c1.Country == "CA"
    assert u1.AmountAdj == Decimal("-100.0000") and u1.AmountCAD == Decimal("-136.5000")
    assert u1.FXRate == Decimal("1.365000")
    assert u1_unknown.AmountAdj == Decimal("100.0000")


def test_income_statement_lines(spark):
    rows = [(2025, "May", "L", "Grain", pt, "Actual", Decimal(v)) for pt, v in [
        ("Sales Revenue", "1000"), ("Cost of Goods Sold", "400"), ("Direct Operating Expenses", "100"),
        ("Other Operating Revenue", "50"), ("Operating Overheads", "200"), ("Other Expense", "30")]]
    df = spark.createDataFrame(rows, "FiscalYear int, Month string, Location string, Pillar string, "
                                     "ProfitType string, DataType string, AmountDisplay decimal(19,4)")
    lines = {r.ProfitType: r.AmountDisplay for r in summary.derived_lines(df).collect()}
    assert lines == {"Gross Margin": Decimal("600.0000"), "Contribution Margin": Decimal("550.0000"),
                     "EBITDA": Decimal("350.0000"), "Net Income": Decimal("320.0000")}


def _site_inputs(spark, cc, hd):
    return spark.createDataFrame(
        [("inventory", "Ridge (CC)", None, cc), ("inventory", "Ridge (HD)", None, hd)],
        "sheet string, location string, unit double, m2026_11 double")


def test_inventory_shares_and_split(spark):
    shares = allocation.inventory_shares(_site_inputs(spark, 10.0, 10950.0), RULES, D(2026, 12, 31))
    got = {r.Location: round(r.share, 6) for r in shares.collect()}
    assert got == {"Ridge (CC)": 0.25, "Ridge (HD)": 0.75}
    gold = _gold(spark, [("Ridge", None, "200", "memo"), ("Ridge", "Ops:Feedlot", "10", None)])
    split = allocation.inventory_split(allocation.allocate(gold, shares, RULES)).collect()
    amounts = sorted((r.record_type, r.Location, r.AmountDisplay) for r in split)
    assert amounts == [("SYNTHETIC_OFFSET", "Ridge", Decimal("-200.0000")),
                       ("SYNTHETIC_SPLIT", "Ridge (CC)", Decimal("50.0000")),
                       ("SYNTHETIC_SPLIT", "Ridge (HD)", Decimal("150.0000"))]
    memos = sorted(r.Memo for r in split)
    assert memos == ["Offset-memo", "Split 25.00%-memo", "Split 75.00%-memo"]
    rec = allocation.allocation_reconcile(spark, allocation.allocate(gold, shares, RULES), RULES)
    assert [tuple(r) for r in rec.collect()] == [("Ridge", Decimal("200.0000"), Decimal("200.0000"),
                                                  Decimal("0.0000"), True)]


def _gold(spark, rows):
    from ledgerlake.operators.finance import GOLD_COLUMNS
    out = []
    for loc, cls, amount, memo in rows:
        r = _ledger_row(Location=loc, Class=cls, Memo=memo, Amount=Decimal(amount))
        r.update(Country="US", AmountAdj=Decimal(amount), AmountCAD=Decimal(amount), FXRate=Decimal("1"),
                 LocationRaw=loc, FiscalYear=2025, Month="May", Pillar="Cattle-Feedlot",
                 AmountDisplay=Decimal(amount), record_type="ORIGINAL")
        out.append(tuple(r[c] for c in GOLD_COLUMNS))
    schema = LEDGER_SCHEMA + (", Country string, AmountAdj decimal(19,4), AmountCAD decimal(19,4), "
                              "FXRate decimal(12,6), LocationRaw string, FiscalYear int, Month string, "
                              "Pillar string, AmountDisplay decimal(19,4), record_type string")
    return spark.createDataFrame(out, schema)


def test_split_legs_add_up_exactly(spark):
    shares = allocation.inventory_shares(_site_inputs(spark, 1.0, 7.0), RULES, D(2026, 12, 31))
    gold = _gold(spark, [("Ridge", None, "0.0001", None), ("Ridge", None, "-333.3333", None),
                         ("Ridge", None, "1000000.0007", "m")])
    split = allocation.inventory_split(allocation.allocate(gold, shares, RULES))
    legs = (split.where(F.col("record_type") == "SYNTHETIC_SPLIT")
            .groupBy("TransactionDate", "Memo").agg(F.sum("AmountDisplay").alias("s")))
    total_split = split.where(F.col("record_type") == "SYNTHETIC_SPLIT").agg(F.sum("Amount")).first()[0]
    total_offset = split.where(F.col("record_type") == "SYNTHETIC_OFFSET").agg(F.sum("Amount")).first()[0]
    assert total_split == -total_offset == Decimal("999666.6675")
    assert legs.count() > 0


def test_class_labels(spark):
    gold = _gold(spark, [("Ridge", "Ops:Feedlot", "1", "a"), ("Ridge", "COW/CALF", "2", None),
                         ("Ridge", "Feedlots", "3", None), ("Ridge", None, "4", None),
                         ("Ridge", "feedlot & cow/calf", "5", None), ("Elsewhere", "Feedlot", "6", None)])
    shares = allocation.inventory_shares(_site_inputs(spark, 1.0, 1.0), RULES, D(2026, 12, 31))
    red = allocation.class_redirect(allocation.allocate(gold, shares, RULES)).collect()
    direct = sorted((r.Location, r.Pillar, r.AmountDisplay) for r in red if r.record_type == "CLASS_DIRECT")
    assert direct == [("Ridge (CC)", "Cattle-CowCalf", Decimal("2.0000")),
                      ("Ridge (HD)", "Cattle-Feedlot", Decimal("1.0000")),
                      ("Ridge (HD)", "Cattle-Feedlot", Decimal("5.0000"))]
    offsets = sorted(r.AmountDisplay for r in red if r.record_type == "CLASS_OFFSET")
    assert offsets == [Decimal("-5.0000"), Decimal("-2.0000"), Decimal("-1.0000")]
    assert {r.Memo for r in red if r.AmountDisplay in (Decimal("2.0000"), Decimal("-2.0000"))} == {None}


def test_latest_inventory_month(spark):
    rows = [("inventory", f"S{i}", None, None if i < 4 else 1.0, None if i < 3 else 1.0, 1.0) for i in range(6)]
    df = spark.createDataFrame(rows, "sheet string, location string, unit double, m2026_02 double, "
                                     "m2026_01 double, m2025_12 double")
    got = allocation.latest_inventory_month(df, D(2026, 3, 15)).collect()
    assert [r.month_column for r in got] == ["m2026_01"]
    empty = spark.createDataFrame([("inventory", "S", None, None)], "sheet string, location string, "
                                                                   "unit double, m2026_02 double")
    with pytest.raises(Exception, match="filled well enough"):
        allocation.latest_inventory_month(empty, D(2026, 3, 15)).collect()


def test_pay_period_assignment(spark):
    cal = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 14), 2024, 2024)],
                                "PP int, START date, `END` date, Cycle int, FiscalYear int")
    rows = spark.createDataFrame([("L", D(2024, 1, 6), 2024), ("L", D(2024, 1, 19), 2024),
                                  ("L", D(2024, 1, 20), 2024), ("L", D(2021, 12, 24), 2022)],
                                 "Location string, TransactionDate date, FiscalYear int")
    got = sorted((r.TransactionDate, r.PPName) for r in
                 labour.assign_pay_periods(rows, cal, RULES, "TransactionDate").collect())
    assert got == [(D(2024, 1, 6), "24-PP01"), (D(2024, 1, 19), "24-PP01"), (D(2024, 1, 20), None)]


def test_unweighted_means(spark):
    level1 = spark.createDataFrame(
        [("A", "p1", "Grain", 2025, 2025, 1, 1.0, 1.0, 10.0, 1, "Payroll"),
         ("A", "p2", "Grain", 2025, 2025, 2, 1.0, 1.0, 20.0, 1, "Payroll"),
         ("B", "p1", "Grain", 2025, 2025, 1, 1.0, 1.0, 60.0, 1, "Payroll"),
         ("B", "p2", "Grain", 2025, 2025, 2, 1.0, None, None, 1, "Payroll")],
        "Location string, PPName string, Pillar string, FiscalYear int, Cycle int, PPNum int, "
        "TotalAmount double, Unit double, AmountPerUnit double, Count bigint, Mode string")
    l2 = {r.Location: (r.AmountPerUnit, r.Count) for r in labour.by_location(level1).collect()}
    assert l2 == {"A": (15.0, 2), "B": (60.0, 2)}
    l3 = labour.by_pillar(labour.by_location(level1)).collect()
    assert [(r.AmountPerUnit, r.Count) for r in l3] == [(37.5, 4)]


def test_unit_rollup_guards(spark):
    units = spark.createDataFrame([("Ranch A", 2.0, "x"), ("Ranch B", 3.0, "x"), ("West", 0.0, "x"),
                                   ("Zero", 0.0, "x")], "Location string, Unit double, Pillar string")
    got = {r.Location: r.Unit for r in labour.unit_rollup(units, RULES).collect()}
    assert got == {"Ranch A": 2.0, "Ranch B": 3.0, "West": 5.0, "Zero": 1.0}
    with pytest.raises(Exception, match="regional ranch units"):
        labour.unit_rollup(units.where("Location != 'Ranch B'"), RULES).collect()


def test_calendar_problems(spark):
    cal = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 14)), (D(2024, 1, 14), D(2024, 1, 27)),
                                 (D(2024, 2, 1), D(2024, 1, 30))], "START date, `END` date")
    got = sorted((r.START, r.problem) for r in labour.calendar_problems(cal).collect())
    assert got == [(D(2024, 1, 1), "overlap"), (D(2024, 1, 14), "gap"), (D(2024, 2, 1), "inverted")]


def test_document_lines_kept(spark):
    docs = spark.createDataFrame(
        [("C1", "Invoice", "9", [("1", "SalesItemLineDetail"), ("2", "SubTotalLineDetail"),
                                 (None, "SalesItemLineDetail"), ("4", None)])],
        "Corp string, entity string, Id string, Line array<struct<Id:string,DetailType:string>>")
    got = [(r.line_pos, r.ln.Id) for r in entities.document_lines(docs).collect()]
    assert got == [(0, "1"), (3, "4")]


def test_outline_classification(spark):
    outline = spark.createDataFrame(
        [(1, "Account", None), (2, "Income Statement", "Account"), (3, "Sales Revenue", "Income Statement"),
         (4, "Crops", "Sales Revenue"), (5, "C1 400000 Wheat", "Crops"), (6, "Wheat", "Crops"),
         (7, "C1 400100 Durum", "Wheat"), (8, "Old DNU", "Crops"), (9, "C1 400200 Rye", "Old DNU"),
         (10, "C1 400300 Short", "Sales Revenue"), (11, "XX 400400 Other corp", "Wheat"),
         (12, "C1 400100 Durum again", "Wheat"), (13, "C1 400500 Orphan", "Nowhere")],
        "row_no bigint, child string, parent string")
    got = {r.AccNum: (r.Category, r.Subcategory, r.row_no)
           for r in hierarchy.account_classification(outline, RULES).collect()}
    assert got == {"C1400000": ("Crops", None, 5), "C1400100": ("Crops", "Wheat", 12)}


def test_item_accounts_on_bill_lines(spark):
    er = spark.createDataFrame(
        [("C1", "Item", "8", None, None, None, None, None, None, None, None, None, ("40",), None, None, None)],
        "Corp string, entity string, Id string, Name string, Description string, FullyQualifiedName string, "
        "Type string, Active boolean, Taxable boolean, SubItem boolean, Level int, MetaData "
        "struct<CreateTime:string,LastUpdatedTime:string>, IncomeAccountRef struct<value:string>, "
        "ExpenseAccountRef struct<value:string>, ParentRef struct<value:string>, x string")
    lines = spark.createDataFrame(
        [("C1", "Bill", ((("12",),), (("8",),))), ("C1", "Bill", ((("12",),), None)),
         ("C1", "Invoice", (None, None))],
        "Corp string, entity string, ln struct<AccountBasedExpenseLineDetail:struct<AccountRef:"
        "struct<value:string>>, ItemBasedExpenseLineDetail:struct<ItemRef:struct<value:string>>>")
    lines = lines.withColumn("ln", F.struct(
        F.col("ln.AccountBasedExpenseLineDetail").alias("AccountBasedExpenseLineDetail"),
        F.col("ln.ItemBasedExpenseLineDetail").alias("ItemBasedExpenseLineDetail"),
        F.lit(None).cast("struct<ItemRef:struct<value:string>>").alias("SalesItemLineDetail"),
        F.lit(None).cast("struct<AccountRef:struct<value:string>>").alias("JournalEntryLineDetail"),
        F.lit(None).cast("struct<AccountRef:struct<value:string>>").alias("DepositLineDetail")))
    got = [r.AccID for r in entities.resolve_line_accounts(lines, entities.item_accounts(er)).collect()]
    assert got == [None, "C112", None]


def test_merge_by_cutoff(spark):
    schema = "Report string, TransactionDate date, v int"
    store = spark.createDataFrame([("PL", D(2025, 1, 5), 1), ("PL", D(2025, 2, 1), 2), ("PL", D(2025, 2, 10), 3),
                                   ("GL", D(2025, 2, 10), 4)], schema)
    batch = spark.createDataFrame([("PL", D(2025, 2, 1), 9)], schema)
    got = sorted(tuple(r) for r in ledger.merge_by_cutoff(store, batch).collect())
    assert got == [("GL", D(2025, 2, 10), 4), ("PL", D(2025, 1, 5), 1), ("PL", D(2025, 2, 1), 9)]
    with pytest.raises(ValueError):
        ledger.merge_by_cutoff(store, batch.withColumn("extra", F.lit(1)))


def test_fx_choice(spark):
    ts = dt.datetime(2026, 1, 1)
    quotes = spark.createDataFrame(
        [(1, "a", 1, "USDCAD", ts, 3.0), (2, "b", 2, "USDCAD", ts, 1.36), (3, "c", 3, "USDCAD", ts, 1.37),
         (4, "b", 2, "USDCAD", ts - dt.timedelta(days=1), 1.2)],
        "quote_id bigint, provider string, priority int, pair string, observed_at timestamp, rate double")
    (row,) = fx.fx_rate_select(quotes, RULES).collect()
    assert (row.rate, row.provider) == (1.36, "b")
    (row,) = fx.fx_rate_select(quotes.where("provider = 'a'"), RULES).collect()
    assert (row.rate, row.provider, row.observed_at) == (1.365, "stored", dt.datetime(2026, 12, 1))


def test_txn_map_priority(spark):
    cands = spark.createDataFrame([("T1", "Payment", "A_inv", 1, 3), ("T1", "Deposit", "A_dep", 4, 0),
                                   ("T2", "Deposit", None, 4, 0), ("T2", "Deposit", "Z", 4, 1)],
                                  "TxnId string, TxnType string, AccID string, priority int, line_pos int")
    best = cands.groupBy("TxnId").agg(
        F.min_by(F.struct("TxnType", "AccID"), F.struct("priority", "line_pos", "AccID")).alias("w"))
    got = {r.TxnId: r.w.AccID for r in best.collect()}
    assert got == {"T1": "A_inv", "T2": None}
    assert banking.bank_lookback_start(D(2026, 12, 31)) == D(2025, 12, 1)


def test_fail_when_any_only_fails_on_violations(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    ok = allocation.fail_when_any(df, df.where("x > 5"), "boom")
    assert sorted(r.x for r in ok.where("x is not null").collect()) == [1, 2]
    with pytest.raises(Exception, match="boom"):
        allocation.fail_when_any(df, df.where("x > 1"), "boom").collect()


def test_rules_apply_in_order(spark):
    df = spark.createDataFrame([("Shop", "Grain"), ("Corporate West", "Grain"), ("Corporate HQ", "Grain")],
                               "Location string, Pillar string")
    out = labour.apply_in_order(df, [
        ("Location IN ('Shop', 'Corporate HQ')", {"Location": "'Unassigned'", "Pillar": "'Unassigned'"}),
        ("Location LIKE 'Corporate%'", {"Location": "'Corporate'"}),
    ])
    assert sorted(map(tuple, out.collect())) == [("Corporate", "Grain"), ("Unassigned", "Unassigned"),
                                                 ("Unassigned", "Unassigned")]


def test_group_location_rules_last_match_wins(spark):
    # Made-up groups and rules for the test.
    groups = spark.createDataFrame([("AB", "North Crew"), ("AB", "Yard"), ("CD", "Anything"), ("EF", "None")],
                                   "corp_short string, group_name string")
    rules = spark.createDataFrame([("AB", "corp", None, "Home", 1), ("AB", "contains", "North", "North Farm", 2),
                                   ("AB", "exact", "Yard", "Yard Site", 3), ("CD", "corp", None, "Delta", 1)],
                                  "corp_short string, kind string, pattern string, location string, rule_no int")
    got = {(r.corp_short, r.group_name): r.Location for r in labour.match_group_locations(groups, rules).collect()}
    assert got == {("AB", "North Crew"): "North Farm", ("AB", "Yard"): "Yard Site", ("CD", "Anything"): "Delta",
                   ("EF", "None"): None}
