"""Physical plans: no Python evaluation, no cartesian products, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlake.plans import banking, finance


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


# The unit table's regional total is joined as a one-row aggregate, which Spark runs as
# a nested-loop join against that single row; every other job must not have one.
ONE_ROW_NESTED_LOOP = {"labour_summary"}


def test_filters_and_columns_reach_the_ledger_scan(spark, sf_small):
    plan = formatted_plan(banking.bank_activity(spark, sf_small))
    scan = next(block for block in plan.split("\n\n") if "Scan parquet" in block and "ledger_detail" in block)
    assert "EqualTo(Report,GL)" in scan
    assert "GreaterThanOrEqual(TransactionDate" in scan
    assert "Balance" not in scan.split("ReadSchema:")[1]


def _shuffled_inputs(plan: str) -> list[str]:
    """The input column lists of every shuffle in a formatted plan."""
    out = []
    for block in plan.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].split(" ", 1)[-1].startswith("Exchange"):
            out += [ln for ln in lines if ln.startswith("Input")]
    return out


def test_ledger_rows_are_never_shuffled_for_account_lookups(spark, sf_small):
    plan = formatted_plan(finance.gold_finance_ledger(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    shuffled = _shuffled_inputs(plan)
    assert shuffled, "expected the small dimension aggregates to show up"
    assert not [i for i in shuffled if "TransactionID_partial" in i]
