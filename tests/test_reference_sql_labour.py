"""Time-tracking and labour jobs against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlake.plans import labour
from ledgerlake.plans import labour_sql as sql
from ledgerlake.plans import time as time_jobs
from tests.compare import assert_same_rows

CASES = [
    ("silver_timesheets", time_jobs.silver_timesheets, sql.SILVER_TIMESHEETS),
    ("silver_time_users", time_jobs.silver_time_users, sql.SILVER_TIME_USERS),
    ("silver_time_groups_jobcodes", time_jobs.silver_time_groups_jobcodes, sql.SILVER_TIME_GROUPS_JOBCODES),
    ("time_dimension_key_check", time_jobs.time_dimension_key_check, sql.TIME_DIMENSION_KEY_CHECK),
    ("location_units", labour.location_units, sql.LOCATION_UNITS),
    ("unit_rollup", labour.unit_rollup, sql.UNIT_ROLLUP),
    ("payroll_select", labour.payroll_select, sql.PAYROLL_SELECT),
    ("pay_period_assign", labour.pay_period_assign, sql.PAY_PERIOD_ASSIGN),
    ("pay_period_dimension", labour.pay_period_dimension, sql.PAY_PERIOD_DIMENSION),
    ("payroll_by_period", labour.payroll_by_period, sql.PAYROLL_BY_PERIOD),
    ("payroll_by_location", labour.payroll_by_location, sql.PAYROLL_BY_LOCATION),
    ("payroll_by_pillar", labour.payroll_by_pillar, sql.PAYROLL_BY_PILLAR),
    ("hours_location_rules", labour.hours_location_rules, sql.HOURS_LOCATION_RULES),
    ("unmapped_time_groups", labour.unmapped_time_groups, sql.UNMAPPED_TIME_GROUPS),
    ("hours_detail", labour.hours_detail, sql.HOURS_DETAIL),
    ("hours_by_period", labour.hours_by_period, sql.HOURS_BY_PERIOD),
    ("hours_by_location", labour.hours_by_location, sql.HOURS_BY_LOCATION),
    ("hours_by_pillar", labour.hours_by_pillar, sql.HOURS_BY_PILLAR),
    ("pay_calendar_check", labour.pay_calendar_check, sql.PAY_CALENDAR_CHECK),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, reference):
    assert_same_rows(job(spark, sf_mid), reference, sf_mid)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_same_rows(job(spark, odd_dir), reference, odd_dir)
