"""Further jobs against their reference SQL, including the streams against the batch rules."""

from __future__ import annotations

import pytest

from ledgerlake.plans import budget, finance, labour
from ledgerlake.plans import finance_sql, labour_sql
from ledgerlake.streaming import jobs
from tests.compare import assert_same_rows

CASES = [
    ("gold_accounts", finance.gold_accounts, finance_sql.GOLD_ACCOUNTS),
    ("budget_commodity", budget.budget_commodity, finance_sql.BUDGET_COMMODITY),
    ("dashboard_extracts", finance.dashboard_extracts, finance_sql.DASHBOARD_EXTRACTS),
    ("labour_summary", labour.labour_summary, labour_sql.LABOUR_SUMMARY),
    ("units_coverage", labour.units_coverage, labour_sql.UNITS_COVERAGE),
    ("fx_quote_stream_rate", jobs.fx_quote_stream_rate, finance_sql.FX_RATE_SELECT),
    ("report_slice_stream_latest", jobs.report_slice_stream_latest, finance_sql.REPORT_SLICE_STREAM_LATEST),
    ("fx_rate_history", finance.fx_rate_history, finance_sql.FX_RATE_HISTORY),
    ("fx_effect_by_month", finance.fx_effect_by_month, finance_sql.FX_EFFECT_BY_MONTH),
    ("budget_variance_to_date", budget.budget_variance_to_date, finance_sql.BUDGET_VARIANCE_TO_DATE),
    ("timesheet_stream_merge", jobs.timesheet_stream_merge, labour_sql.SILVER_TIMESHEETS),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, reference):
    assert_same_rows(job(spark, sf_mid), reference, sf_mid)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_same_rows(job(spark, odd_dir), reference, odd_dir)
