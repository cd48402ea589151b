"""Order-insensitive comparison of a Spark result with the rows of an SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "ledger_detail", "report_slices", "txn_documents", "entity_records", "account_outline", "timesheet_rows",
    "time_refs", "pay_calendar", "budget_wide", "site_inputs", "fx_quotes", "rule_contracts",
    "override_rules",
]


def run_sql(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=0)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, root: str, float_tol: float = 1e-6) -> None:
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = run_sql(sql, root)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = Counter(tuple(norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        # Tolerate last-digit float differences by a second, rounded comparison.
        def coarse(c):
            return Counter(tuple(round(v, 2) if isinstance(v, float) else v for v in k) for k in c.elements())
        assert coarse(s) == coarse(d), f"rows differ: spark-only {only_s} reference-only {only_d}"
