"""Jobs against their reference SQL on the small and mid-size test tables."""

from __future__ import annotations

import pytest

from ledgerlake.plans import accounting, budget, finance
from ledgerlake.plans import finance_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("account_classification", accounting.account_classification, sql.ACCOUNT_CLASSIFICATION),
    ("silver_accounts", accounting.silver_accounts, sql.SILVER_ACCOUNTS),
    ("silver_items", accounting.silver_items, sql.SILVER_ITEMS),
    ("silver_terms", accounting.silver_terms, sql.SILVER_TERMS),
    ("silver_classes_farms", accounting.silver_classes_farms, sql.SILVER_CLASSES_FARMS),
    ("location_pillars", finance.location_pillars, sql.LOCATION_PILLARS),
    ("ledger_sign_fx", finance.ledger_sign_fx, sql.LEDGER_SIGN_FX),
    ("ledger_fx_check", finance.ledger_fx_check, sql.LEDGER_FX_CHECK),
    ("gold_finance_ledger", finance.gold_finance_ledger, sql.GOLD_FINANCE_LEDGER),
    ("monthly_actuals", finance.monthly_actuals, sql.MONTHLY_ACTUALS),
    ("budget_long", budget.budget_long, sql.BUDGET_LONG),
    ("unmapped_budget_report", budget.unmapped_budget_report, sql.UNMAPPED_BUDGET_REPORT),
    ("budget_vs_actual", budget.budget_vs_actual, sql.BUDGET_VS_ACTUAL),
    ("budget_actual_coverage", budget.budget_actual_coverage, sql.BUDGET_ACTUAL_COVERAGE),
    ("summary_grain_check", budget.summary_grain_check, sql.SUMMARY_GRAIN_CHECK),
    ("profit_type_summary", budget.profit_type_summary, sql.PROFIT_TYPE_SUMMARY),
    ("income_statement", budget.income_statement, sql.INCOME_STATEMENT),
    ("fx_rate_select", finance.fx_rate_select, sql.FX_RATE_SELECT),
    ("report_slice_selection", accounting.report_slice_selection, sql.REPORT_SLICE_SELECTION),
    ("load_audit", accounting.load_audit, sql.LOAD_AUDIT),
    ("reporting_windows", finance.reporting_windows, sql.REPORTING_WINDOWS),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, reference):
    assert_same_rows(job(spark, sf_mid), reference, sf_mid)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_same_rows(job(spark, odd_dir), reference, odd_dir)
