"""Report flattening against a plain recursive walk of the same report trees."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerlake.operators import hierarchy
from ledgerlake.plans import accounting

PL_LAYOUTS = {
    10: ["TransactionDate", "TransactionType", "DocNumber", "Name", "Location", "Class", "Memo", "SplitAcc",
         "Amount", "Balance"],
    9: ["TransactionDate", "TransactionType", "DocNumber", "Name", "Class", "Memo", "SplitAcc", "Amount",
        "Balance"],
    8: ["TransactionDate", "TransactionType", "DocNumber", "Name", "Memo", "SplitAcc", "Amount", "Balance"],
}
GL = ["TransactionDate", "TransactionType", "DocNumber", "IsAdjust", "Name", "Memo", "SplitAcc", "Amount",
      "Balance"]
COLS = ["Corp", "Report", "TransactionDate", "TransactionType", "DocNumber", "IsAdjust", "Name", "Location",
        "Class", "Memo", "SplitAcc", "Amount", "Balance", "TransactionID_partial", "NameID", "SplitAccID",
        "ClassID", "FarmID", "AccID", "AccNum", "AccName"]


def _current_bodies(root, reports):
    con = duckdb.connect()
    q = f"""SELECT Corp, report, arg_max(body, (fetched_at, slice_id)) FROM read_parquet('{root}/report_slices.parquet')
            WHERE report IN ({", ".join(repr(r) for r in reports)}) GROUP BY Corp, report, slice_start"""
    return con.execute(q).fetchall()


def _rules(root, section):
    con = duckdb.connect()
    return dict(con.execute(f"SELECT name, value FROM read_parquet('{root}/rule_contracts.parquet') "
                            f"WHERE section = '{section}' ORDER BY ord").fetchall())


def _walk(nodes, header, header_id, out):
    for n in nodes:
        if n.get("type") == "Data":
            out.append((n.get("ColData", []), header, header_id))
        else:
            cells = (n.get("Header") or {}).get("ColData") or [{}]
            hv, hid = cells[0].get("value"), cells[0].get("id")
            _walk((n.get("Rows") or {}).get("Row") or [], hv if re.match(r"\d{6} ", hv or "") else header,
                  hid if hid else header_id, out)


def _blank(v):
    return None if v in ("", None) else v


def expected_leaves(root):
    pl_cells = {k: int(v) for k, v in _rules(root, "pl_cells").items()}
    rows = []
    for corp, report, body in _current_bodies(root, ["ProfitAndLoss", "GeneralLedger"]):
        leaves = []
        _walk(json.loads(body)["Rows"]["Row"], None, None, leaves)
        gl = report == "GeneralLedger"
        layout = GL if gl else PL_LAYOUTS[pl_cells[corp]]
        for cells, header, header_id in leaves:
            if cells and cells[0].get("value") == "Beginning Balance":
                continue
            named = {name: cells[i] if i < len(cells) else {} for i, name in enumerate(layout)}

            def val(name):
                return _blank(named.get(name, {}).get("value"))

            def ident(name):
                i = _blank(named.get(name, {}).get("id"))
                return None if i is None else corp + i

            ttype = val("TransactionType")
            if gl and ttype in ("Bill Payment (Cheque)", "Bill Payment (Check)"):
                ttype = "BillPaymentCheck"
            rec = {
                "Corp": corp, "Report": "GL" if gl else "PL",
                "TransactionDate": dt.date.fromisoformat(val("TransactionDate")) if val("TransactionDate") else None,
                "TransactionType": ttype,
                "DocNumber": None if val("DocNumber") is None else f"{corp}-{val('DocNumber')}",
                "IsAdjust": val("IsAdjust"), "Name": val("Name"), "Location": val("Location"),
                "Class": val("Class"), "Memo": val("Memo"), "SplitAcc": val("SplitAcc"),
                "Amount": None if val("Amount") is None else round(float(Decimal(val("Amount"))), 4),
                "Balance": None if val("Balance") is None else round(float(Decimal(val("Balance"))), 4),
                "TransactionID_partial": ident("TransactionType"), "NameID": ident("Name"),
                "SplitAccID": ident("SplitAcc"), "ClassID": ident("Class"), "FarmID": ident("Location"),
                "AccID": None if not header_id else corp + header_id,
                "AccNum": None if header is None else corp + header[:6],
                "AccName": None if header is None else header[6:].strip(),
            }
            rows.append(tuple(rec[c] for c in COLS))
    return rows


def test_report_leaves_match_a_plain_walk(spark, sf_mid):
    got = accounting.report_leaves(spark, sf_mid)
    assert got.columns == COLS
    norm = [tuple(round(float(v), 4) if isinstance(v, Decimal) else v for v in r) for r in got.collect()]
    assert Counter(norm) == Counter(expected_leaves(sf_mid))


def test_aging_buckets_and_totals(spark, sf_mid):
    got = accounting.aging_detail(spark, sf_mid).collect()
    expected = 0
    buckets = set()
    for _corp, _report, body in _current_bodies(sf_mid, ["AgedPayableDetail"]):
        top = json.loads(body)["Rows"]["Row"][:-1]
        for section in top:
            leaves = []
            _walk([section], None, None, leaves)
            expected += len(leaves)
            if leaves:
                buckets.add(section["Header"]["ColData"][0]["value"])
    assert len(got) == expected
    assert {r.APCategory for r in got} == buckets
    assert all(r.ReportDate == dt.date(2026, 12, 31) for r in got)
    for r in got:
        assert r.AmountCAD == (r.Amount * r.FXRate).quantize(Decimal("0.0001"))


def _deep_tree(depth: int, wide: int) -> dict:
    """Made-up report: sections within each other, with leaves and a named account at every fourth level."""
    cells = [{"value": v, "id": i} for v, i in (("2025-01-02", ""), ("Bill", "7"), ("No", ""), ("", ""), ("Ann", "3"),
                                                ("m", ""), ("s", "5"), ("12.5", ""), ("1", ""))]
    node = {"type": "Data", "ColData": cells}
    for level in range(depth, 0, -1):
        name = f"{100000 + level} Account {level}" if level % 4 == 0 else f"Group {level}"
        leaf = {"type": "Data", "ColData": [*cells[:5], {"value": f"level {level}"}, *cells[6:]]}
        node = {"type": "Section", "Header": {"ColData": [{"value": name, "id": str(level) if level % 3 == 0 else ""}]},
                "Rows": {"Row": [leaf] * wide + [node]}}
    return {"Rows": {"Row": [node, {"type": "Section"}, {"type": "Data", "ColData": cells}]}}


def test_outline_of_any_depth(spark):
    # Made-up outline: an account 30 levels below the root, and a row whose parent is missing.
    rows = [(0, "Account", None)] + [(i, f"L{i}", "Account" if i == 1 else f"L{i - 1}") for i in range(1, 30)]
    rows += [(30, "BH 123456 Deep", "L29"), (31, "BH 222222 Lost", "nowhere")]
    outline = spark.createDataFrame(rows, "row_no long, child string, parent string")
    paths = {r.row_no: r.path for r in hierarchy.outline_paths(outline).collect()}
    assert paths[30] == [f"L{i}" for i in range(1, 30)] + ["BH 123456 Deep"] and paths[0] == []
    assert sorted(paths) == list(range(31))
