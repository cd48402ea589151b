"""Document facts and bank activity jobs against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlake.plans import accounting, banking
from ledgerlake.plans import banking_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("silver_customers", accounting.silver_customers, sql.SILVER_CUSTOMERS),
    ("silver_vendors", accounting.silver_vendors, sql.SILVER_VENDORS),
    ("silver_fact_lines", accounting.silver_fact_lines, sql.SILVER_FACT_LINES),
    ("silver_linked_txn", accounting.silver_linked_txn, sql.SILVER_LINKED_TXN),
    ("txn_account_map", banking.txn_account_map, sql.TXN_ACCOUNT_MAP),
    ("bank_activity", banking.bank_activity, sql.BANK_ACTIVITY),
    ("bank_activity_match", banking.bank_activity_match, sql.BANK_ACTIVITY_MATCH),
    ("unmatched_bank_report", banking.unmatched_bank_report, sql.UNMATCHED_BANK_REPORT),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, reference):
    assert_same_rows(job(spark, sf_mid), reference, sf_mid)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_same_rows(job(spark, odd_dir), reference, odd_dir)
