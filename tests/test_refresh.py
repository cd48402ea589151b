"""Runs over freshly landed reports: what they write, what they leave alone, and when they stop."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import ledger, summary
from ledgerlake.plans import accounting, banking, budget, refresh
from ledgerlake.sources.rules import rules_from_rows
from ledgerlake.sources.tables import LEDGER_COLUMNS, SCHEMAS, read_table

D = Decimal


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def files_under(folder: str) -> dict[str, float]:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture()
def store(spark, sf_mid, scratch) -> str:
    path = f"{scratch}/ledger"
    accounting.write_ledger_store(read_table(spark, sf_mid, "ledger_detail"), path)
    return path


def test_merge_rewrites_changed_quarters_only(spark, sf_mid, store):
    # A made-up row of a later quarter, which no landed report has, must go with its partition.
    late = read_table(spark, sf_mid, "ledger_detail").limit(1).withColumns(
        {"Report": F.lit("PL"), "TransactionDate": F.lit(dt.date(2031, 5, 1))})
    accounting.write_ledger_store(late, store)
    before = files_under(store)
    accounting.write_ledger_merge(spark, sf_mid, store)
    after = accounting.read_ledger_store(spark, store)
    assert after.where("Quarter >= '2031-01-01'").count() == 0
    merged = rows_of(after.drop("Quarter"))
    assert merged == rows_of(accounting.ledger_merge_by_cutoff(spark, sf_mid))
    first = after.where("Report = 'PL'").agg(F.min("Quarter")).first()[0]
    batch = accounting.report_leaves(spark, sf_mid, light=True).groupBy("Report").agg(F.min("TransactionDate").alias("d")).collect()
    now = files_under(store)
    old = {path for path in before for r in batch
           if f"Report={r.Report}/" in path and path.split("Quarter=")[1][:10] < f"{r.d.year}-{(r.d.month - 1) // 3 * 3 + 1:02}-01"}
    assert old and first < min(r.d for r in batch)
    assert all(now.get(path) == before[path] for path in old)
    accounting.write_ledger_merge(spark, sf_mid, store)
    assert rows_of(accounting.read_ledger_store(spark, store).drop("Quarter")) == merged


def test_refresh_writes_the_statement_and_runs_again(spark, sf_mid, store, scratch):
    expected = rows_of(refresh.finance_refresh(spark, sf_mid))
    for _ in range(2):
        refresh.write_finance_refresh(spark, sf_mid, store, f"{scratch}/gold")
        assert rows_of(spark.read.parquet(f"{scratch}/gold/income_statement")) == expected
    plain = budget.income_statement(spark, sf_mid)
    budgets = [row for row in expected if "Budget" in row]
    assert budgets and Counter(budgets) == rows_of(plain.where("DataType = 'Budget'"))
    gold = spark.read.parquet(f"{scratch}/gold/gold_pl")
    actuals = spark.read.parquet(f"{scratch}/gold/actuals")
    assert gold.agg(F.sum("AmountDisplay")).first()[0] is not None and actuals.where("DataType != 'Actual'").isEmpty()


@pytest.mark.parametrize("fault", ["rates", "pillars", "columns"])
def test_a_failed_check_leaves_stored_tables_alone(spark, sf_mid, store, scratch, monkeypatch, fault):
    refresh.write_finance_refresh(spark, sf_mid, store, f"{scratch}/gold")
    before = files_under(scratch)
    if fault == "rates":
        convert = ledger.fx_convert
        monkeypatch.setattr(ledger, "fx_convert", lambda *a, **k: convert(*a, **k).withColumn(
            "FXRate", F.when(F.col("Report") == "PL", F.rand() + 1).otherwise(F.col("FXRate")).cast("decimal(12,6)")))
    elif fault == "pillars":
        monkeypatch.setattr(refresh.summary, "pillar_grain_violations", lambda both: both)
    else:
        leaves = accounting.report_leaves
        monkeypatch.setattr(accounting, "report_leaves", lambda *a, **k: leaves(*a, **k).withColumn("Extra", F.lit(1)))
    with pytest.raises(ValueError, match={"rates": "FXRate", "pillars": "pillar", "columns": "Extra"}[fault]):
        refresh.write_finance_refresh(spark, sf_mid, store, f"{scratch}/gold")
    assert files_under(scratch) == before


def test_rates_of_an_empty_ledger(spark, scratch):
    watched, check = ledger.watch_rates(spark.createDataFrame([], "FXRate decimal(12,6)"))
    watched.write.parquet(f"{scratch}/none")
    check()


def ledger_rows(spark, rows):
    """Made-up ledger rows of (Corp, date, transaction, amount)."""
    named = [{"Corp": c, "Report": "PL", "TransactionDate": d, "TransactionID_partial": t, "Amount": a, "AccID": "A"} for c, d, t, a in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in LEDGER_COLUMNS) for r in named], SCHEMAS["ledger_detail"])


def test_reconcile_counts_copies(spark, sf_mid):
    day, later = dt.date(2025, 2, 3), dt.date(2025, 4, 1)
    stored = ledger_rows(spark, [("BH", day, "1", D(5))] * 3 + [("BH", day, "2", None), ("BH", None, None, D(1))])
    landed = ledger_rows(spark, [("BH", day, "1", D(5)), ("BH", day, "2", None), ("BH", day, "3", D(7)), ("BH", later, "4", D(2))])
    got = {r.QuarterStart: tuple(r)[3:] for r in ledger.reconcile(stored, landed).collect()}
    assert got == {dt.date(2025, 1, 1): (4, 3, D(15), D(12), 2, 1), dt.date(2025, 4, 1): (0, 1, D(0), D(2), 0, 1), None: (1, 0, D(1), D(0), 1, 0)}
    whole = accounting.ledger_source_reconcile(spark, sf_mid).collect()
    assert whole and all(r.StoredRows - r.OnlyStored == r.LandedRows - r.OnlyLanded for r in whole)
    assert sum(r.StoredRows for r in whole) == read_table(spark, sf_mid, "ledger_detail").count()
    assert sum(r.LandedRows for r in whole) == accounting.report_leaves(spark, sf_mid).count()


def test_day_rates_before_within_and_after_the_quotes(spark):
    rules = rules_from_rows([("stored_rate", "USDCAD", "1.365000", 1), ("country", "MV", "US", 2)])
    rows = [("MV", "PL", "US", dt.date(2025, 3, d), D(100)) for d in (1, 2, 9)] + [("BH", "PL", "CA", dt.date(2025, 3, 2), D(9))]
    converted = spark.createDataFrame(rows, "Corp string, Report string, Country string, TransactionDate date, AmountAdj decimal(19,4)")
    history = spark.createDataFrame([(dt.date(2025, 3, 2), D("1.35")), (dt.date(2025, 3, 3), D("1.4"))], "day date, rate decimal(12,6)")
    got = [tuple(r) for r in ledger.rate_effect(converted, history, rules).collect()]
    assert got == [("MV", 2025, "March", D(300), D("409.5"), D("411.5"), D(2))]
    assert ledger.rate_effect(converted, history.where("false"), rules).first().FXEffect == 0


def test_variance_adds_up_over_missing_months(spark):
    rows = [("November", "Budget", D(100)), ("January", "Budget", D(50)), ("December", "Actual", D(80)), ("January", "Actual", D(90))]
    statement = spark.createDataFrame([(2025, m, "L", "P", "T", t, a) for m, t, a in rows],
                                      "FiscalYear int, Month string, Location string, Pillar string, ProfitType string, DataType string, AmountDisplay decimal(19,4)")
    got = {r.Month: tuple(r)[5:] for r in summary.variance_to_date(statement).collect()}
    assert got == {"November": (100, 0, -100, 100, 0, -100), "December": (0, 80, 80, 100, 80, -20), "January": (50, 90, 40, 150, 170, 20)}


def test_cash_flow_keeps_every_movement(spark, sf_mid):
    flow = banking.weekly_cash_flow(spark, sf_mid).collect()
    activity = banking.bank_activity(spark, sf_mid).groupBy("BankAccID").agg(F.sum("BankAmount").alias("net"), F.count("*").alias("n")).collect()
    for bank in activity:
        of = [r for r in flow if r.BankAccID == bank.BankAccID]
        assert (sum(r.Net for r in of), sum(r.Movements for r in of)) == (bank.net or 0, bank.n)
    assert flow and all(r.Outflow <= 0 <= r.Inflow and r.Inflow + r.Outflow == r.Net and r.Week.weekday() == 0 for r in flow)
    assert len({tuple(r)[:4] for r in flow}) == len(flow)
