"""Balances, receivables, cash ahead, restated budgets and overlapping hours against reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerlake.operators.balances import month_end_balances
from ledgerlake.operators.timesheets import double_counted_hours
from ledgerlake.plans import balances, balances_sql, budget, time
from tests.compare import assert_same_rows

CASES = [
    ("month_end_balances", balances.month_end_balances, balances_sql.MONTH_END_BALANCES),
    ("receivables_aging", balances.receivables_aging, balances_sql.RECEIVABLES_AGING),
    ("cash_outlook", balances.cash_outlook, balances_sql.CASH_OUTLOOK),
    ("legacy_budget", budget.legacy_budget, balances_sql.LEGACY_BUDGET),
    ("double_counted_hours", time.double_counted_hours, balances_sql.DOUBLE_COUNTED_HOURS),
]


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, name, job, reference, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), reference, root)


def test_balances_fill_months_without_rows(spark):
    rows = spark.createDataFrame([("A", "GL", "1", dt.date(2026, 1, 31), 100), ("A", "GL", "1", dt.date(2026, 3, 5), -30),
                                  ("A", "PL", "1", dt.date(2026, 3, 5), 7)],
                                 "Corp string, Report string, AccID string, TransactionDate date, AmountCAD int")
    accounts = spark.createDataFrame([("1", "Balance Sheet", "Assets", "Cash")],
                                     "AccID string, AccountingType string, ProfitType string, Category string")
    got = month_end_balances(rows, accounts, dt.date(2026, 4, 2)).orderBy("MonthEnd").collect()
    assert [(r.MonthEnd.month, r.MonthEnd.day, int(r.Movement), int(r.Balance)) for r in got] == [
        (1, 31, 100, 100), (2, 28, 0, 100), (3, 31, -30, 70), (4, 30, 0, 70)]


def test_overlapping_hours(spark):
    def day(*spans):
        rows = [("c", "u", dt.datetime(2026, 5, 1) + dt.timedelta(hours=a), dt.datetime(2026, 5, 1) + dt.timedelta(hours=b)) for a, b in spans]
        found = double_counted_hours(spark.createDataFrame(rows, "corp string, user_id string, start timestamp_ntz, end timestamp_ntz"))
        return [(r.day.day, r.LoggedHours, r.CoveredHours, r.DoubleHours) for r in found.orderBy("day").collect()]

    assert day((8, 12), (11, 15)) == day((8, 9), (9, 12), (11, 15)) == [(1, 8.0, 7.0, 1.0)]
    assert day((8, 9), (8, 9), (8, 9)) == [(1, 3.0, 1.0, 2.0)]
    assert day((8, 12), (12, 15)) == []
    assert day((20, 26), (23, 25)) == [(1, 5.0, 4.0, 1.0), (2, 3.0, 2.0, 1.0)]
